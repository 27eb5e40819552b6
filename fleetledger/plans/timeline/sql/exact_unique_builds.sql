-- The exact counts that approx_unique_builds estimates.
WITH listed AS (
    SELECT s.uuid, s.server_group, unnest([strftime(snapshot_date, '%Y-%m'), 'all']) AS period,
           CASE WHEN position > 0 THEN to_json([package, version, release, arch]) END AS build
    FROM server_snapshots s JOIN snapshot_runs USING (run_id) LEFT JOIN {{entries}} USING (record_id)
)
SELECT period, server_group, count(DISTINCT uuid) AS servers, count(DISTINCT build) AS builds,
       count(DISTINCT uuid || build) AS server_builds
FROM listed
WHERE uuid IS NOT NULL
GROUP BY ALL
