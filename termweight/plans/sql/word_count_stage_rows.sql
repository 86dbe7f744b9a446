-- Valid word-count stage lines as typed rows.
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
)
SELECT run_id, part_file, line_no, term, doc_id, term_count FROM wc
