WITH listed AS (
    SELECT run_id, 'server' AS kind, coalesce('uuid ' || uuid, 'record ' || record_id) AS id FROM server_snapshots
    UNION ALL
    SELECT run_id, 'package', doc_id FROM {{timed_entries}}
), held AS (
    SELECT DISTINCT after_run, kind, id FROM listed JOIN {{surviving_runs}} USING (run_id)
), steps AS (
    SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run FROM snapshot_runs
), removed AS (
    SELECT run_id, kind, id FROM steps JOIN held ON after_run = previous_run
    EXCEPT
    SELECT * FROM held
)
SELECT run_id, snapshot_date,
       (SELECT count(*) FROM listed WHERE run_id = r.run_id AND kind = 'server') AS servers_parsed,
       (SELECT count(*) FROM listed WHERE run_id = r.run_id AND kind = 'package') AS packages_parsed,
       (SELECT count(*) FROM {{rollup}} WHERE run_id = r.run_id) AS rollup_buckets,
       (SELECT count(*) FROM removed WHERE run_id = r.run_id AND kind = 'server') AS servers_removed,
       (SELECT count(*) FROM removed WHERE run_id = r.run_id AND kind = 'package') AS packages_removed,
       (SELECT count(*) FROM held WHERE after_run = r.run_id AND kind = 'server') AS servers_stored,
       (SELECT count(*) FROM held WHERE after_run = r.run_id AND kind = 'package') AS packages_stored
FROM snapshot_runs r
