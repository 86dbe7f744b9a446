-- Files known on 2026-04-01 00:00 UTC.
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM file_events ORDER BY event_id
), known AS (SELECT * FROM ev WHERE event_time <= TIMESTAMPTZ '2026-04-01 00:00:00+00' AND arrival_time <= TIMESTAMPTZ '2026-04-01 00:00:00+00'), decided AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY corpus, file_name
                                     ORDER BY event_time DESC, event_id DESC) AS rk
        FROM known) WHERE rk = 1
), present AS (
    SELECT corpus, file_name, coalesce(text, '') AS text, event_id, event_time
    FROM decided WHERE action = 'upsert'
)
SELECT corpus, file_name, text, event_id, event_time FROM present
