WITH listed AS (
    SELECT DISTINCT snapshot_date, e.uuid, package, version
    FROM {{entries}} e JOIN {{daily_sightings}} USING (record_id)
    WHERE package IS NOT NULL AND version IS NOT NULL
), holders AS (
    SELECT snapshot_date, package, count(DISTINCT uuid) AS total FROM listed GROUP BY ALL
), shares AS (
    SELECT snapshot_date, package, version, count(*) AS servers, count(*) / max(total) AS share
    FROM listed JOIN holders USING (snapshot_date, package) GROUP BY ALL
)
SELECT *, (snapshot_date - min(snapshot_date) OVER lifetime)::INT AS days_since_first,
       min(snapshot_date) FILTER (share >= 0.5) OVER lifetime AS majority_date
FROM shares
WINDOW lifetime AS (PARTITION BY package, version)
