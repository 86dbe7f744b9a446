-- Current files of every corpus after all file events.
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM file_events ORDER BY event_id
), decided AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY corpus, file_name
                                     ORDER BY event_time DESC, event_id DESC) AS rk
        FROM ev) WHERE rk = 1
), present AS (
    SELECT corpus, file_name, coalesce(text, '') AS text, event_id, event_time
    FROM decided WHERE action = 'upsert'
)
SELECT corpus, file_name, text, event_id, event_time FROM present
