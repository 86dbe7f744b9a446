-- Plain scores of the present files after all file events (corpus, doc_id, term, score).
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
), stoks AS (
    SELECT corpus, file_name AS doc_id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS term FROM present
), counts AS (
    SELECT corpus, doc_id, term, count(*) AS term_count FROM stoks GROUP BY ALL
), sizes AS (
    SELECT corpus, doc_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM counts GROUP BY ALL
), vocab AS (
    SELECT corpus, term, count(*) AS doc_freq FROM counts GROUP BY ALL
), nd AS (
    SELECT corpus, count(*) AS num_docs FROM present GROUP BY ALL
)
SELECT c.corpus, c.doc_id, c.term,
       log10(c.term_count / s.doc_size + 1) * log10((n.num_docs + 1) / (v.doc_freq + 1)) AS score
FROM counts c JOIN sizes s USING (corpus, doc_id) JOIN vocab v USING (corpus, term) JOIN nd n USING (corpus)
