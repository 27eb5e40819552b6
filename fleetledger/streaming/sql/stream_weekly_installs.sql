WITH installs AS (
    SELECT * FROM {{timed_entries}}
    WHERE uuid IS NOT NULL AND utc_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid, package, version, release, arch, utc_time ORDER BY run_id,
        record_id) = 1
)
SELECT date_trunc('week', utc_time)::DATE AS week_start, owner, email, sl, count(*) AS installs
FROM installs
GROUP BY ALL
