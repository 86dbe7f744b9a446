-- Latest and last successful run of each corpus.
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY corpus ORDER BY started_at DESC, run_id DESC) AS rk,
           row_number() OVER (PARTITION BY corpus ORDER BY (status = 'succeeded') DESC, started_at DESC, run_id DESC) AS sk
    FROM run_manifest
)
SELECT l.corpus, l.run_id AS latest_run_id, l.status AS latest_status,
       s.run_id AS last_success_run_id, s.finished_at AS last_success_at,
       (SELECT count(*) FROM run_manifest m WHERE m.corpus = l.corpus) AS runs
FROM ordered l LEFT JOIN ordered s ON s.corpus = l.corpus AND s.sk = 1 AND s.status = 'succeeded'
WHERE l.rk = 1
