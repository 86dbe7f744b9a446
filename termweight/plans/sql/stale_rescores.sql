-- Corpora whose latest run did not succeed, rescored with that run's profile.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), lines AS (
    SELECT DISTINCT file_id, line_offset, line FROM file_lines
), doc_lines AS (
    SELECT d.corpus, d.file_id, d.doc_id, l.line_offset, l.line FROM lines l JOIN docs d USING (file_id)
), stale AS (
    SELECT corpus, profile FROM (
        SELECT corpus, profile, status,
               row_number() OVER (PARTITION BY corpus ORDER BY started_at DESC, run_id DESC) AS rk
        FROM run_manifest) WHERE rk = 1 AND status <> 'succeeded'
      AND corpus IN (SELECT corpus FROM corpus_files)
), p_toks AS (
    SELECT corpus, doc_id, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS term FROM doc_lines
), p_counts AS (
    SELECT corpus, doc_id, term, count(*) AS term_count FROM p_toks GROUP BY ALL
), p_sizes AS (
    SELECT corpus, doc_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM p_counts GROUP BY ALL
), p_vocab AS (
    SELECT corpus, term, count(*) AS doc_freq FROM p_counts GROUP BY ALL
), p_nd AS (
    SELECT corpus, count(*) AS num_docs FROM corpus_files GROUP BY ALL
), p_scores AS (
    SELECT c.corpus, c.doc_id, c.term, c.term_count, s.doc_size, v.doc_freq, n.num_docs,
           log10(c.term_count / s.doc_size + 1) * log10((n.num_docs + 1) / (v.doc_freq + 1)) AS score
    FROM p_counts c JOIN p_sizes s USING (corpus, doc_id) JOIN p_vocab v USING (corpus, term)
    JOIN p_nd n USING (corpus)
), s_shapes AS (
    SELECT d.corpus, d.doc_id, s.first_line, coalesce(s.n_lines, 0) AS n_lines,
           coalesce(s.has_token, false) AS has_token
    FROM docs d LEFT JOIN (
        SELECT file_id, arg_min(line, line_offset) AS first_line, count(*) AS n_lines,
               bool_or(regexp_matches(line, '[^ \t\n\x0B\f\r]')) AS has_token
        FROM doc_lines GROUP BY file_id) s USING (file_id)
), s_empties AS (
    SELECT corpus, doc_id, '' AS term FROM s_shapes
    WHERE n_lines = 0 OR (n_lines = 1 AND first_line = '')
       OR (has_token AND ((first_line = '' AND n_lines >= 2) OR regexp_matches(first_line, '^[ \t\n\x0B\f\r]')))
), s_toks AS (
    SELECT corpus, doc_id, regexp_replace(tok, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS term
    FROM (SELECT corpus, doc_id, unnest(regexp_extract_all(line, '[^ \t\n\x0B\f\r]+')) AS tok FROM doc_lines)
    UNION ALL SELECT * FROM s_empties
), s_counts AS (
    SELECT corpus, doc_id, term, count(*) AS term_count FROM s_toks GROUP BY ALL
), s_sizes AS (
    SELECT corpus, doc_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM s_counts GROUP BY ALL
), s_vocab AS (
    SELECT corpus, term, count(*) AS doc_freq FROM s_counts GROUP BY ALL
), s_nd AS (
    SELECT corpus, count(*) AS num_docs FROM docs GROUP BY ALL
), s_scores AS (
    SELECT c.corpus, c.doc_id, c.term, c.term_count, s.doc_size, v.doc_freq, n.num_docs,
           log10(c.term_count / s.doc_size + 1) * log10((n.num_docs + 1) / (v.doc_freq + 1)) AS score
    FROM s_counts c JOIN s_sizes s USING (corpus, doc_id) JOIN s_vocab v USING (corpus, term)
    JOIN s_nd n USING (corpus)
), c_clean_raw AS (
    SELECT corpus, doc_id, unnest(regexp_extract_all(line, '[^ \t\n\f\r]+')) AS raw FROM doc_lines
), c_clean_norm AS (
    SELECT corpus, doc_id, regexp_replace(lower(raw), '[.,''{}=(!?)"]', '', 'g') AS term FROM c_clean_raw
), c_clean_toks AS (
    SELECT corpus, doc_id, term FROM c_clean_norm
    WHERE term <> ''
      AND NOT regexp_full_match(term, '(?s)(?:\[.*\]|[0-9](?:.*[\p{L}\p{Nd}_])?|[^a-zA-Z0-9]+[a-zA-Z0-9:]*)')
), c_counts AS (
    SELECT corpus, doc_id, term, count(*) AS term_count FROM c_clean_toks GROUP BY ALL
), c_sizes AS (
    SELECT corpus, doc_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM c_counts GROUP BY ALL
), c_vocab AS (
    SELECT corpus, term, count(*) AS doc_freq FROM c_counts GROUP BY ALL
), c_nd AS (
    SELECT corpus, count(*) AS num_docs FROM corpus_files GROUP BY ALL
), c_scores AS (
    SELECT c.corpus, c.doc_id, c.term, c.term_count, s.doc_size, v.doc_freq, n.num_docs,
           ln(c.term_count / s.doc_size + 1) * ln((n.num_docs + 1) / (v.doc_freq + 1)) AS score
    FROM c_counts c JOIN c_sizes s USING (corpus, doc_id) JOIN c_vocab v USING (corpus, term)
    JOIN c_nd n USING (corpus)
)
SELECT corpus, 'plain' AS profile, doc_id, term, score FROM p_scores WHERE corpus IN (SELECT corpus FROM stale WHERE profile = 'plain')
UNION ALL
SELECT c.corpus, 'split', c.doc_id, c.term, log10(c.term_count / s.doc_size + 1) * log10((n.num_docs + 1) / (v.doc_freq + 1))
FROM s_counts c JOIN s_sizes s USING (corpus, doc_id) JOIN s_vocab v USING (corpus, term) JOIN s_nd n USING (corpus)
WHERE c.corpus IN (SELECT corpus FROM stale WHERE profile = 'split')
UNION ALL
SELECT corpus, 'clean', doc_id, term, score FROM c_scores WHERE corpus IN (SELECT corpus FROM stale WHERE profile = 'clean')
