WITH since_last_clean AS (
    SELECT * FROM {{advisory_states}}
    QUALIFY bool_and(version IS NOT NULL) OVER (PARTITION BY uuid, advisory_id ORDER BY snapshot_date DESC)
)
SELECT uuid, advisory_id, naam, owner, email, sl, package, version, severity, fixed_version, published,
       min(snapshot_date) OVER (PARTITION BY uuid, advisory_id) AS affected_since,
       (today - greatest(affected_since, published))::INT AS days_exposed
FROM since_last_clean
QUALIFY snapshot_date = today
