-- Stage lines that do not parse.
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
SELECT s.run_id, s.stage, s.part_file, s.line_no, s.line FROM stage_lines s
WHERE NOT EXISTS (SELECT 1 FROM wc w WHERE s.stage = 'word_count' AND w.run_id = s.run_id AND w.part_file = s.part_file AND w.line_no = s.line_no)
  AND NOT EXISTS (SELECT 1 FROM ds d WHERE s.stage = 'doc_size' AND d.run_id = s.run_id AND d.part_file = s.part_file AND d.line_no = s.line_no)
