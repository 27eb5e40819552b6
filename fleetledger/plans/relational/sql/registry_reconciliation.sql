WITH reported AS (
    SELECT lower(uuid) AS server_id, record_id, owner,
           list_distinct(list_transform(extra_packages, lambda e: to_json([e.name, e.version, e.release, e.arch])))
               AS builds
    FROM server_snapshots
    WHERE uuid IS NOT NULL AND run_id = (SELECT max(run_id) FROM server_snapshots)
    QUALIFY row_number() OVER (PARTITION BY lower(uuid) ORDER BY record_id DESC) = 1
), linked AS (
    SELECT server_id, list(DISTINCT to_json([package, version, release, arch])) AS builds
    FROM {{stored_links}} GROUP BY server_id
), registered AS (
    SELECT * FROM db_servers LEFT JOIN linked USING (server_id)
)
SELECT server_id,
       CASE WHEN record_id IS NULL THEN 'stored_only' WHEN hostname IS NULL THEN 'reported_only' ELSE 'both' END
           AS presence,
       inventory_status,
       CASE WHEN presence = 'both' THEN s.owner IS DISTINCT FROM r.owner END AS owner_changed,
       len(list_intersect(coalesce(s.builds, []), coalesce(r.builds, []))) AS builds_same,
       coalesce(len(s.builds), 0) - builds_same AS builds_stored_only,
       coalesce(len(r.builds), 0) - builds_same AS builds_reported_only
FROM registered s FULL JOIN reported r USING (server_id)
