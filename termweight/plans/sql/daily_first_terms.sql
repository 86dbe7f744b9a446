-- Cleaned terms first seen in the stream on each UTC day.
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM file_events ORDER BY event_id
), versions AS (
    SELECT event_id, CAST(timezone('UTC', event_time) AS DATE) AS day, text FROM ev
    WHERE action = 'upsert' AND text IS NOT NULL
      AND epoch_us(arrival_time) - epoch_us(event_time) <= 3600000000
), raw AS (
    SELECT event_id, day, unnest(regexp_extract_all(text, '[^ \t\n\f\r]+')) AS raw FROM versions
), norm AS (
    SELECT event_id, day, regexp_replace(lower(raw), '[.,''{}=(!?)"]', '', 'g') AS term FROM raw
), vt AS (
    SELECT DISTINCT event_id, day, term FROM norm
    WHERE term <> ''
      AND NOT regexp_full_match(term, '(?s)(?:\[.*\]|[0-9](?:.*[\p{L}\p{Nd}_])?|[^a-zA-Z0-9]+[a-zA-Z0-9:]*)')
)
SELECT day, count(*) AS new_terms FROM (SELECT term, min(day) AS day FROM vt GROUP BY term) GROUP BY day
