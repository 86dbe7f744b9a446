-- Plain scores of every file version in the feed, against the corpora as last scanned.
WITH docs AS (
    SELECT corpus, file_id, file_name AS doc_id
    FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), vocab AS (
    SELECT corpus, term, count(DISTINCT doc_id) AS doc_freq FROM (
        SELECT d.corpus, d.doc_id, unnest(regexp_extract_all(l.line, '[^ \t\n\x0B\f\r]+')) AS term
        FROM docs d JOIN file_lines l USING (file_id)) GROUP BY ALL
), nd AS (
    SELECT corpus, count(*) AS num_docs FROM corpus_files GROUP BY ALL
), versions AS (
    SELECT DISTINCT event_id, corpus, file_name, coalesce(text, '') AS text FROM file_events WHERE action = 'upsert'
), counts AS (
    SELECT event_id, corpus, file_name, term, count(*) AS term_count FROM (
        SELECT event_id, corpus, file_name, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS term FROM versions)
    GROUP BY ALL
), sizes AS (
    SELECT event_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM counts GROUP BY ALL
)
SELECT c.event_id, c.corpus, c.file_name, c.term, c.term_count, s.doc_size, coalesce(v.doc_freq, 0) AS doc_freq, n.num_docs,
       log10(c.term_count / s.doc_size + 1) * log10((n.num_docs + 1) / (coalesce(v.doc_freq, 0) + 1)) AS score
FROM counts c JOIN sizes s USING (event_id) JOIN nd n USING (corpus) LEFT JOIN vocab v USING (corpus, term)
