-- The changes of each package and arch between a server's successive sightings.
WITH highest AS (
    SELECT * FROM {{rated_builds}}
    QUALIFY row_number() OVER (PARTITION BY uuid, run_id, package, arch ORDER BY newness DESC) = 1
), steps AS (
    SELECT uuid, run_id, lag(run_id) OVER (PARTITION BY uuid ORDER BY run_id) AS previous_run
    FROM {{sightings}} QUALIFY previous_run IS NOT NULL
), earlier AS (
    SELECT h.* REPLACE (s.run_id AS run_id) FROM highest h JOIN steps s ON s.uuid = h.uuid AND s.previous_run = h.run_id
), later AS (
    SELECT * FROM highest SEMI JOIN steps USING (uuid, run_id)
)
SELECT uuid, run_id, package, arch,
       CASE WHEN e.newness IS NULL THEN 'installed' WHEN l.newness IS NULL THEN 'removed'
            WHEN l.newness > e.newness THEN 'upgraded' ELSE 'downgraded' END AS event,
       e.version AS old_version, e.release AS old_release, l.version AS new_version, l.release AS new_release
FROM earlier e FULL JOIN later l USING (uuid, run_id, package, arch)
WHERE e.newness IS DISTINCT FROM l.newness
