-- Term weights that changed between 2026-04-01 and 2026-05-01 00:00 UTC, and what changed them.
WITH ev AS (
    SELECT DISTINCT ON (event_id) * FROM file_events ORDER BY event_id
), moments AS (
    SELECT unnest([TIMESTAMPTZ '2026-04-01 00:00:00+00', TIMESTAMPTZ '2026-05-01 00:00:00+00']) AS moment, unnest([0, 1]) AS side
), files AS (
    SELECT side, corpus, file_name AS doc_id, text FROM (
        SELECT * FROM ev JOIN moments ON event_time <= moment AND arrival_time <= moment
        QUALIFY row_number() OVER (PARTITION BY side, corpus, file_name ORDER BY event_time DESC, event_id DESC) = 1)
    WHERE action = 'upsert'
), toks AS (
    SELECT side, corpus, doc_id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS term FROM files
), counts AS (
    SELECT side, corpus, doc_id, term, count(*) AS tc FROM toks GROUP BY ALL
), cells AS (
    SELECT *, CAST(sum(tc) OVER (PARTITION BY side, corpus, doc_id) AS HUGEINT) AS ds,
           CAST(count(*) OVER (PARTITION BY side, corpus, term) AS HUGEINT) AS df FROM counts
), scored AS (
    SELECT *, log10(tc / ds + 1) * log10((nd + 1) / (df + 1)) AS score
    FROM cells JOIN (SELECT side, corpus, CAST(count(*) AS HUGEINT) AS nd FROM files GROUP BY ALL) USING (side, corpus)
), presence AS (
    SELECT corpus, doc_id, bool_or(side = 0) AS before, bool_or(side = 1) AS after FROM files GROUP BY ALL
), compared AS (
    SELECT corpus, doc_id, term, o.score AS old_score, n.score AS new_score,
           CASE WHEN NOT before THEN 'file_added' WHEN NOT after THEN 'file_removed'
                WHEN o.tc IS NULL THEN 'term_added' WHEN n.tc IS NULL THEN 'term_removed'
                WHEN o.tc * n.ds <> n.tc * o.ds AND (o.nd + 1) * (n.df + 1) <> (n.nd + 1) * (o.df + 1) THEN 'both'
                WHEN o.tc * n.ds <> n.tc * o.ds THEN 'text'
                WHEN (o.nd + 1) * (n.df + 1) <> (n.nd + 1) * (o.df + 1) THEN 'corpus' END AS cause
    FROM (SELECT * FROM scored WHERE side = 0) o FULL JOIN (SELECT * FROM scored WHERE side = 1) n USING (corpus, doc_id, term)
    JOIN presence USING (corpus, doc_id)
)
SELECT * FROM compared WHERE cause IS NOT NULL
