-- Clean-profile scores: lowercased, stripped, noise-filtered terms, natural logarithms.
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
), counts AS (
    SELECT corpus, doc_id, term, count(*) AS term_count FROM clean_toks GROUP BY ALL
), sizes AS (
    SELECT corpus, doc_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM counts GROUP BY ALL
), vocab AS (
    SELECT corpus, term, count(*) AS doc_freq FROM counts GROUP BY ALL
), nd AS (
    SELECT corpus, count(*) AS num_docs FROM corpus_files GROUP BY ALL
), scores AS (
    SELECT c.corpus, c.doc_id, c.term, c.term_count, s.doc_size, v.doc_freq, n.num_docs,
           ln(c.term_count / s.doc_size + 1) * ln((n.num_docs + 1) / (v.doc_freq + 1)) AS score
    FROM counts c JOIN sizes s USING (corpus, doc_id) JOIN vocab v USING (corpus, term)
    JOIN nd n USING (corpus)
)
SELECT * FROM scores
