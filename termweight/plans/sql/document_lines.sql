-- Distinct lines of every document.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), lines AS (
    SELECT DISTINCT file_id, line_offset, line FROM file_lines
), doc_lines AS (
    SELECT d.corpus, d.file_id, d.doc_id, l.line_offset, l.line FROM lines l JOIN docs d USING (file_id)
)
SELECT corpus, doc_id, line_offset, line FROM doc_lines
