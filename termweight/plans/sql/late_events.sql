-- Events arriving more than an hour after they happened.
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM file_events ORDER BY event_id
)
SELECT event_id, corpus, file_name, action, (epoch_us(arrival_time) - epoch_us(event_time)) / 1000000.0 AS delay_seconds
FROM ev WHERE epoch_us(arrival_time) - epoch_us(event_time) > 3600000000
