WITH slots AS (
    SELECT uuid, max(newness) < max(max(newness)) OVER (PARTITION BY package, arch) AS outdated
    FROM {{rated_builds}}
    WHERE run_id = (SELECT max(run_id) FROM server_snapshots)
    GROUP BY uuid, package, arch
)
SELECT owner, sl, count(DISTINCT uuid) AS servers, servers - count(DISTINCT uuid) FILTER (outdated) AS current_servers,
       count(outdated) AS slots, count(*) FILTER (outdated) AS outdated_slots, avg((NOT outdated)::INT) AS compliance
FROM {{fleet}} LEFT JOIN slots USING (uuid)
GROUP BY owner, sl
