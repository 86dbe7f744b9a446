-- Split-profile scores: trimmed whitespace tokens plus a leading empty token, base 10, num_docs = documents.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), lines AS (
    SELECT DISTINCT file_id, line_offset, line FROM file_lines
), doc_lines AS (
    SELECT d.corpus, d.file_id, d.doc_id, l.line_offset, l.line FROM lines l JOIN docs d USING (file_id)
), shapes AS (
    SELECT d.corpus, d.doc_id, s.first_line, coalesce(s.n_lines, 0) AS n_lines,
           coalesce(s.has_token, false) AS has_token
    FROM docs d LEFT JOIN (
        SELECT file_id, arg_min(line, line_offset) AS first_line, count(*) AS n_lines,
               bool_or(regexp_matches(line, '[^ \t\n\x0B\f\r]')) AS has_token
        FROM doc_lines GROUP BY file_id) s USING (file_id)
), empties AS (
    SELECT corpus, doc_id, '' AS term FROM shapes
    WHERE n_lines = 0 OR (n_lines = 1 AND first_line = '')
       OR (has_token AND ((first_line = '' AND n_lines >= 2) OR regexp_matches(first_line, '^[ \t\n\x0B\f\r]')))
), toks AS (
    SELECT corpus, doc_id, regexp_replace(tok, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term
    FROM (SELECT corpus, doc_id, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS tok FROM doc_lines)
    UNION ALL SELECT * FROM empties
), counts AS (
    SELECT corpus, doc_id, term, count(*) AS term_count FROM toks GROUP BY ALL
), sizes AS (
    SELECT corpus, doc_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM counts GROUP BY ALL
), vocab AS (
    SELECT corpus, term, count(*) AS doc_freq FROM counts GROUP BY ALL
), nd AS (
    SELECT corpus, count(*) AS num_docs FROM docs GROUP BY ALL
), scores AS (
    SELECT c.corpus, c.doc_id, c.term, c.term_count, s.doc_size, v.doc_freq, n.num_docs,
           log10(c.term_count / s.doc_size + 1) * log10((n.num_docs + 1) / (v.doc_freq + 1)) AS score
    FROM counts c JOIN sizes s USING (corpus, doc_id) JOIN vocab v USING (corpus, term)
    JOIN nd n USING (corpus)
)
SELECT c.corpus, c.doc_id, c.term, c.term_count, s.doc_size, v.doc_freq, n.num_docs, log10(c.term_count / s.doc_size + 1) * log10((n.num_docs + 1) / (v.doc_freq + 1)) AS score FROM counts c JOIN sizes s USING (corpus, doc_id) JOIN vocab v USING (corpus, term) JOIN nd n USING (corpus)
