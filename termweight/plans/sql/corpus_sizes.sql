-- Listed entries, documents and documents without a token, per corpus.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), lines AS (
    SELECT DISTINCT file_id, line_offset, line FROM file_lines
), doc_lines AS (
    SELECT d.corpus, d.file_id, d.doc_id, l.line_offset, l.line FROM lines l JOIN docs d USING (file_id)
)
SELECT e.corpus, e.entries, e.documents, coalesce(x.empty_documents, 0) AS empty_documents
FROM (SELECT corpus, count(*) AS entries,
             count(*) FILTER (WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')) AS documents
      FROM corpus_files GROUP BY corpus) e
LEFT JOIN (SELECT d.corpus, count(*) FILTER (WHERE NOT coalesce(t.has_token, false)) AS empty_documents
           FROM docs d LEFT JOIN (SELECT file_id, bool_or(regexp_matches(line, '[^ \t\n\x0B\f\r]')) AS has_token
                                  FROM doc_lines GROUP BY file_id) t USING (file_id)
           GROUP BY d.corpus) x USING (corpus)
