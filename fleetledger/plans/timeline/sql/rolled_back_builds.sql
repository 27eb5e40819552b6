WITH events AS (
    SELECT * FROM {{version_moves}}
), ups AS (
    SELECT package, new_version AS version, new_release AS release, arch, count(*) AS upgrades
    FROM events WHERE event = 'upgraded' GROUP BY ALL
), downs AS (
    SELECT package, old_version AS version, old_release AS release, arch, count(*) AS rollbacks,
           count(DISTINCT owner) AS owners, max(snapshot_date) AS last_rollback
    FROM events WHERE event = 'downgraded' GROUP BY ALL
)
SELECT package, version, release, arch, coalesce(upgrades, 0) AS upgrades, rollbacks, owners, last_rollback
FROM downs LEFT JOIN ups USING (package, version, release, arch)
