-- Every upserted version of every file, when it was valid and how many lines it changed.
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM file_events ORDER BY event_id
), kept AS (
    SELECT *, CASE WHEN action = 'upsert' THEN coalesce(text, '') ELSE '' END AS body FROM ev
    QUALIFY row_number() OVER (PARTITION BY corpus, file_name, event_time ORDER BY event_id DESC) = 1
), steps AS (
    SELECT *, coalesce(lag(body) OVER w, '') AS before, lead(event_time) OVER w AS valid_to,
           count(*) FILTER (action = 'upsert') OVER w AS version
    FROM kept WINDOW w AS (PARTITION BY corpus, file_name ORDER BY event_time)
), lines AS (
    SELECT event_id, unnest(string_split(regexp_replace(body, '\n\z', ''), chr(10))) AS line, 1 AS n, 0 AS m
    FROM steps WHERE body <> ''
    UNION ALL
    SELECT event_id, unnest(string_split(regexp_replace(before, '\n\z', ''), chr(10))), 0, 1 FROM steps WHERE before <> ''
), by_line AS (
    SELECT event_id, line, sum(n) - sum(m) AS more FROM lines GROUP BY ALL
), changes AS (
    SELECT event_id, sum(greatest(more, 0)) AS added, sum(greatest(-more, 0)) AS removed FROM by_line GROUP BY ALL
)
SELECT corpus, file_name, version, event_id, event_time AS valid_from, valid_to,
       CAST(coalesce(added, 0) AS BIGINT) AS lines_added, CAST(coalesce(removed, 0) AS BIGINT) AS lines_removed
FROM steps LEFT JOIN changes USING (event_id) WHERE action = 'upsert'
