WITH steps AS (
    SELECT *, lag(version) OVER earlier AS previous_version, count(version) OVER earlier AS affected_so_far,
           min(snapshot_date) FILTER (version IS NULL) OVER later - snapshot_date AS days,
           max(snapshot_date) OVER later AS last_seen
    FROM {{advisory_states}} WHERE snapshot_date >= published
    WINDOW earlier AS (PARTITION BY uuid, advisory_id ORDER BY snapshot_date),
           later AS (PARTITION BY uuid, advisory_id ORDER BY snapshot_date DESC)
)
SELECT owner, severity, count(*) AS exposures, count(days) AS closed,
       count(*) FILTER (days IS NULL AND last_seen = today) AS still_open,
       count(*) FILTER (days IS NULL AND last_seen < today) AS unreported,
       count(*) FILTER (affected_so_far > 1) AS reopened,
       quantile_cont(days, 0.5) AS median_days, max(days)::INT AS max_days
FROM steps
WHERE version IS NOT NULL AND previous_version IS NULL
GROUP BY owner, severity
