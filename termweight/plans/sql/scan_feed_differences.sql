-- Files on which the last scan of a corpus and the feed of file changes disagree.
WITH decided AS (
    SELECT * FROM (SELECT DISTINCT ON (event_id) * FROM file_events ORDER BY event_id)
    WHERE NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
    QUALIFY row_number() OVER (PARTITION BY corpus, file_name ORDER BY event_time DESC, event_id DESC) = 1
), docs AS (
    SELECT * FROM corpus_files
    WHERE entry_kind = 'file' AND NOT starts_with(file_name, '.') AND NOT starts_with(file_name, '_')
    QUALIFY row_number() OVER (PARTITION BY corpus, file_name ORDER BY file_id) = 1
), texts AS (
    SELECT file_id, string_agg(line, chr(10) ORDER BY line_offset) AS text
    FROM (SELECT DISTINCT file_id, line_offset, line FROM file_lines) GROUP BY file_id
), compared AS (
    SELECT coalesce(d.corpus, e.corpus) AS corpus, coalesce(d.file_name, e.file_name) AS file_name,
           CASE WHEN d.file_id IS NULL THEN CASE WHEN e.action = 'upsert' THEN 'missing' END
                WHEN e.event_id IS NULL THEN 'unannounced'
                WHEN e.action <> 'upsert' THEN 'deleted'
                WHEN coalesce(t.text, '') <> regexp_replace(coalesce(e.text, ''), '\n\z', '') THEN 'changed' END AS status,
           CASE WHEN d.modified_at > e.event_time THEN 'scan' WHEN d.modified_at < e.event_time THEN 'feed' END AS newer
    FROM docs d LEFT JOIN texts t USING (file_id)
    FULL JOIN decided e ON d.corpus = e.corpus AND d.file_name = e.file_name
)
SELECT corpus, file_name, status, newer FROM compared WHERE status IS NOT NULL
