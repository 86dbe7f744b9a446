-- Documents whose whole text equals another document of the corpus.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), lines AS (
    SELECT DISTINCT file_id, line_offset, line FROM file_lines
), doc_lines AS (
    SELECT d.corpus, d.file_id, d.doc_id, l.line_offset, l.line FROM lines l JOIN docs d USING (file_id)
), texts AS (
    SELECT d.corpus, d.doc_id, coalesce(t.text, '') AS text
    FROM docs d LEFT JOIN (SELECT file_id, string_agg(line, chr(10) ORDER BY line_offset) AS text
                           FROM doc_lines GROUP BY file_id) t USING (file_id)
)
SELECT corpus, doc_id, group_first, group_size FROM (
    SELECT corpus, doc_id, min(doc_id) OVER w AS group_first, count(*) OVER w AS group_size
    FROM texts WHERE text <> '' WINDOW w AS (PARTITION BY corpus, text)) WHERE group_size >= 2
