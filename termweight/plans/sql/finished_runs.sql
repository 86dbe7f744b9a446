-- Scores of runs that stopped after their word-count stage.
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
), chosen AS (
    SELECT run_id, num_docs FROM run_manifest
    WHERE num_docs IS NOT NULL AND run_id IN (SELECT run_id FROM stage_lines WHERE stage = 'word_count')
), rsizes AS (
    SELECT run_id, doc_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM run_counts GROUP BY ALL
), rvocab AS (
    SELECT run_id, term, count(*) AS doc_freq FROM run_counts GROUP BY ALL
), resumed AS (
    SELECT c.run_id, c.doc_id, c.term, c.term_count, s.doc_size, v.doc_freq, k.num_docs,
           ln(c.term_count / s.doc_size + 1) * ln((k.num_docs + 1) / (v.doc_freq + 1)) AS score
    FROM run_counts c JOIN chosen k USING (run_id) JOIN rsizes s USING (run_id, doc_id)
    JOIN rvocab v USING (run_id, term)
)
SELECT r.* FROM resumed r JOIN run_manifest m USING (run_id)
WHERE m.status IN ('failed', 'killed', 'running')
  AND r.run_id NOT IN (SELECT run_id FROM stage_lines WHERE stage = 'doc_size')
