-- The upgrades and downgrades between a server's sightings, taken in the order of the days they describe.
WITH highest AS (
    SELECT * FROM {{rated_builds}}
    QUALIFY row_number() OVER (PARTITION BY uuid, run_id, package, arch ORDER BY newness DESC) = 1
), steps AS (
    SELECT uuid, run_id, owner, snapshot_date,
           lag(run_id) OVER (PARTITION BY uuid ORDER BY snapshot_date, run_id) AS previous_run
    FROM {{sightings}} JOIN snapshot_runs USING (run_id)
)
SELECT owner, snapshot_date, l.package, l.arch, if(l.newness > e.newness, 'upgraded', 'downgraded') AS event,
       e.version AS old_version, e.release AS old_release, l.version AS new_version, l.release AS new_release
FROM steps s
JOIN highest l ON l.uuid = s.uuid AND l.run_id = s.run_id
JOIN highest e ON e.uuid = s.uuid AND e.run_id = s.previous_run AND e.package = l.package AND e.arch = l.arch
WHERE e.newness <> l.newness
