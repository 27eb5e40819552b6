WITH installed AS (
    SELECT * FROM {{timed_entries}} SEMI JOIN {{fleet}} USING (record_id)
    QUALIFY row_number() OVER (PARTITION BY uuid, package, version, release, arch ORDER BY position DESC) = 1
)
SELECT date_trunc('week', utc_time)::DATE AS week_start, owner, email, sl, count(*) AS installs,
       count(DISTINCT uuid) AS servers
FROM installed
WHERE utc_time IS NOT NULL
GROUP BY ALL
