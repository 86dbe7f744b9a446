-- Plain scores of the scanned corpora with the feed of file changes laid over them.
WITH decided AS (
    SELECT corpus, file_name, action, event_id, event_time, coalesce(text, '') AS text FROM (
        SELECT *, row_number() OVER (PARTITION BY corpus, file_name ORDER BY event_time DESC, event_id DESC) AS rk
        FROM (SELECT DISTINCT * FROM file_events)) WHERE rk = 1
), applied AS (
    SELECT d.* FROM decided d
    WHERE NOT EXISTS (SELECT 1 FROM corpus_files f WHERE f.corpus = d.corpus AND f.file_name = d.file_name
                      AND f.modified_at IS NOT NULL AND f.modified_at >= d.event_time)
), kept AS (
    SELECT f.* FROM corpus_files f
    WHERE NOT EXISTS (SELECT 1 FROM applied a WHERE a.corpus = f.corpus AND a.file_name = f.file_name)
), entries AS (
    SELECT corpus, file_name, entry_kind FROM kept
    UNION ALL SELECT corpus, file_name, 'file' FROM applied WHERE action = 'upsert'
), texts AS (
    SELECT k.corpus, k.file_name, l.line AS text
    FROM kept k JOIN (SELECT DISTINCT file_id, line_offset, line FROM file_lines) l USING (file_id) WHERE k.entry_kind = 'file'
    UNION ALL SELECT corpus, file_name, text FROM applied WHERE action = 'upsert'
), toks AS (
    SELECT corpus, file_name AS doc_id, unnest(regexp_extract_all(text, '[^ \t\n\x0B\f\r]+')) AS term FROM texts
    WHERE NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
), counts AS (
    SELECT corpus, doc_id, term, count(*) AS term_count FROM toks GROUP BY ALL
), sizes AS (
    SELECT corpus, doc_id, CAST(sum(term_count) AS BIGINT) AS doc_size FROM counts GROUP BY ALL
), vocab AS (
    SELECT corpus, term, count(*) AS doc_freq FROM counts GROUP BY ALL
), nd AS (
    SELECT corpus, count(*) AS num_docs FROM entries GROUP BY ALL
)
SELECT c.corpus, c.doc_id, c.term, c.term_count, s.doc_size, v.doc_freq, n.num_docs,
       log10(c.term_count / s.doc_size + 1) * log10((n.num_docs + 1) / (v.doc_freq + 1)) AS score
FROM counts c JOIN sizes s USING (corpus, doc_id) JOIN vocab v USING (corpus, term) JOIN nd n USING (corpus)
