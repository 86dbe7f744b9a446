-- Every normalised token, its occurrences and whether the clean tokenizer keeps it.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), lines AS (
    SELECT DISTINCT file_id, line_offset, line FROM file_lines
), doc_lines AS (
    SELECT d.corpus, d.file_id, d.doc_id, l.line_offset, l.line FROM lines l JOIN docs d USING (file_id)
), clean_raw AS (
    SELECT corpus, doc_id, unnest(regexp_extract_all(line, '[^ \t\n\f\r]+')) AS raw FROM doc_lines
), clean_norm AS (
    SELECT corpus, doc_id, regexp_replace(lower(raw), '[.,''{}=(!?)"]', '', 'g') AS term FROM clean_raw
), clean_toks AS (
    SELECT corpus, doc_id, term FROM clean_norm
    WHERE term <> ''
      AND NOT regexp_full_match(term, '(?s)(?:\[.*\]|[0-9](?:.*[\p{L}\p{Nd}_])?|[^a-zA-Z0-9]+[a-zA-Z0-9:]*)')
)
SELECT term AS token, count(*) AS occurrences,
       term <> '' AND NOT regexp_full_match(term, '(?s)(?:\[.*\]|[0-9](?:.*[\p{L}\p{Nd}_])?|[^a-zA-Z0-9]+[a-zA-Z0-9:]*)') AS kept
FROM clean_norm GROUP BY term
