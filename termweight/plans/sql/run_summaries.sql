-- Lines, invalid lines, documents, terms and tokens of each stored run stage.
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
), ds_valid AS (
    SELECT run_id, part_file, line_no,
           regexp_extract(line, '(?s)^(.+)@([^@]+)\t([0-9]+)/([0-9]+)$', 1) AS term,
           regexp_extract(line, '(?s)^(.+)@([^@]+)\t([0-9]+)/([0-9]+)$', 2) AS doc_id,
           TRY_CAST(regexp_extract(line, '(?s)^(.+)@([^@]+)\t([0-9]+)/([0-9]+)$', 3) AS BIGINT) AS term_count,
           TRY_CAST(regexp_extract(line, '(?s)^(.+)@([^@]+)\t([0-9]+)/([0-9]+)$', 4) AS BIGINT) AS doc_size
    FROM stage_lines
    WHERE stage = 'doc_size' AND regexp_full_match(line, '(?s)(.+)@([^@]+)\t([0-9]+)/([0-9]+)')
), ds AS (
    SELECT * FROM ds_valid WHERE term_count >= 1 AND doc_size >= 1
)
SELECT s.run_id, s.stage, s.lines, s.lines - coalesce(v.valid, 0) AS invalid,
       w.documents, w.terms, w.tokens, m.status, m.num_docs
FROM (SELECT run_id, stage, count(*) AS lines FROM stage_lines GROUP BY ALL) s
LEFT JOIN (SELECT run_id, 'word_count' AS stage, count(*) AS valid FROM wc GROUP BY ALL
           UNION ALL SELECT run_id, 'doc_size', count(*) FROM ds GROUP BY ALL) v USING (run_id, stage)
LEFT JOIN (SELECT run_id, 'word_count' AS stage, count(DISTINCT doc_id) AS documents,
                  count(DISTINCT term) AS terms, CAST(sum(term_count) AS BIGINT) AS tokens
           FROM run_counts GROUP BY ALL) w USING (run_id, stage)
LEFT JOIN run_manifest m USING (run_id)
