WITH installs AS (
    SELECT DISTINCT uuid, package, version, release, arch, utc_time
    FROM {{timed_entries}} WHERE uuid IS NOT NULL AND utc_time IS NOT NULL
), pauses AS (
    SELECT *, epoch(utc_time) - epoch(lag(utc_time) OVER (PARTITION BY uuid ORDER BY utc_time)) AS pause FROM installs
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY uuid ORDER BY utc_time) AS session_number FROM pauses
)
SELECT uuid, min(utc_time) AS session_start, max(utc_time) AS session_end, count(*) AS installs,
       count(DISTINCT package) AS packages
FROM numbered
GROUP BY uuid, session_number
