WITH debuts AS (
    SELECT package, version AS new_version, release AS new_release, arch, min(snapshot_date) AS debut
    FROM {{entries}} JOIN snapshot_runs USING (run_id) GROUP BY ALL
)
SELECT owner, count(*) AS upgrades, quantile_cont(snapshot_date - debut, 0.5) AS median_days,
       quantile_cont(snapshot_date - debut, 0.9) AS p90_days, max(snapshot_date - debut)::INT AS max_days
FROM {{version_moves}}
JOIN debuts USING (package, new_version, new_release, arch)
WHERE event = 'upgraded'
GROUP BY owner
