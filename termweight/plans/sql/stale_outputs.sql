-- Stage outputs written after a later run of the same corpus had succeeded.
WITH parts AS (
    SELECT run_id, stage, part_file, max(written_at) AS written_at,
           arg_max(byte_size, (written_at, write_id)) AS size
    FROM stage_files GROUP BY ALL
), outputs AS (
    SELECT run_id, stage, max(written_at) AS written_at, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes
    FROM parts GROUP BY ALL
)
SELECT o.run_id, o.stage, r.corpus, o.written_at,
       arg_max(l.run_id, (l.started_at, l.run_id)) AS superseded_by, o.files, o.bytes
FROM outputs o JOIN run_manifest r USING (run_id)
JOIN run_manifest l ON l.corpus = r.corpus AND (l.started_at, l.run_id) > (r.started_at, r.run_id)
    AND l.status = 'succeeded' AND l.finished_at < o.written_at
GROUP BY ALL
