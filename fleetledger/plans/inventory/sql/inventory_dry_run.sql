-- Each file stands in for a run, so that the shared subqueries apply to its servers.
WITH server_snapshots AS MATERIALIZED (
    SELECT row_number() OVER () AS record_id, file_id AS run_id, packages AS extra_packages,
           * EXCLUDE (file_id, position, packages)
    FROM {{file_servers}}
), counts AS (
    SELECT run_id AS file_id, sum(server_count)::BIGINT AS servers, sum(package_count)::BIGINT AS package_rows,
           count(*) AS rollup_buckets
    FROM {{rollup}} GROUP BY run_id
), warnings AS (
    SELECT run_id AS file_id, count(*) AS time_warnings
    FROM {{timed_entries}} WHERE reason IN ('unknown_zone', 'bad_datetime') GROUP BY run_id
), checked AS (
    SELECT file_id, CASE WHEN objects IS NOT NULL THEN 0 END AS zero_if_sound FROM {{files}} WHERE feed = 'inventory'
)
SELECT file_id, CASE WHEN zero_if_sound = 0 THEN 'ok' ELSE 'malformed' END AS status,
       coalesce(servers, zero_if_sound) AS servers, coalesce(package_rows, zero_if_sound) AS package_rows,
       coalesce(rollup_buckets, zero_if_sound) AS rollup_buckets,
       coalesce(time_warnings, zero_if_sound) AS time_warnings
FROM checked LEFT JOIN counts USING (file_id) LEFT JOIN warnings USING (file_id)
