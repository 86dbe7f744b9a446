-- Word-count keys found in only one of the two latest runs of a corpus.
WITH wc_valid AS (
    SELECT run_id, part_file, line_no,
           regexp_extract(line, '(?s)^(.+)@([^@]+)\t([0-9]+)$', 1) AS term,
           regexp_extract(line, '(?s)^(.+)@([^@]+)\t([0-9]+)$', 2) AS doc_id,
           TRY_CAST(regexp_extract(line, '(?s)^(.+)@([^@]+)\t([0-9]+)$', 3) AS BIGINT) AS term_count
    FROM stage_lines
    WHERE stage = 'word_count' AND regexp_full_match(line, '(?s)(.+)@([^@]+)\t([0-9]+)')
), wc AS (
    SELECT * FROM wc_valid WHERE term_count >= 1
), run_counts AS (
    SELECT run_id, term, doc_id, min(term_count) AS term_count
    FROM wc GROUP BY ALL HAVING min(term_count) = max(term_count)
), ranked AS (
    SELECT run_id, corpus, row_number() OVER (PARTITION BY corpus ORDER BY started_at DESC, run_id DESC) AS rk
    FROM run_manifest WHERE run_id IN (SELECT run_id FROM stage_lines WHERE stage = 'word_count')
), pairs AS (
    SELECT * FROM ranked WHERE rk <= 2 AND corpus IN (SELECT corpus FROM ranked WHERE rk = 2)
), pred AS (
    SELECT p.corpus, c.term, c.doc_id, c.term_count FROM run_counts c JOIN pairs p ON p.run_id = c.run_id AND p.rk = 1
), act AS (
    SELECT p.corpus, c.term, c.doc_id, c.term_count FROM run_counts c JOIN pairs p ON p.run_id = c.run_id AND p.rk = 2
)
SELECT corpus, term, doc_id, 'predicted' AS side FROM (SELECT corpus, term, doc_id FROM pred EXCEPT SELECT corpus, term, doc_id FROM act)
UNION ALL
SELECT corpus, term, doc_id, 'actual' AS side FROM (SELECT corpus, term, doc_id FROM act EXCEPT SELECT corpus, term, doc_id FROM pred)
