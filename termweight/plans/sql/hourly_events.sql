-- File events per corpus, UTC hour and action.
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM file_events ORDER BY event_id
)
SELECT corpus, date_trunc('hour', timezone('UTC', event_time)) AS hour, action, count(*) AS events
FROM ev GROUP BY ALL
