-- Valid document-size stage lines as typed rows.
WITH ds_valid AS (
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
SELECT run_id, part_file, line_no, term, doc_id, term_count, doc_size FROM ds
