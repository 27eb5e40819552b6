WITH builds AS (
    SELECT *, dense_rank() OVER newest_first - 1 AS builds_behind,
           first(version) OVER newest_first AS newest_version, first(release) OVER newest_first AS newest_release
    FROM {{rated_builds}}
    WHERE run_id = (SELECT max(run_id) FROM server_snapshots)
    WINDOW newest_first AS (PARTITION BY package, arch ORDER BY newness DESC)
    QUALIFY row_number() OVER (PARTITION BY uuid, package, arch ORDER BY newness DESC) = 1
)
SELECT uuid, package, arch, version, release, newest_version, newest_release, builds_behind
FROM builds
WHERE builds_behind > 0
