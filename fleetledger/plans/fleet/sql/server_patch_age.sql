WITH clock AS (
    SELECT max(run_at) AS latest_start FROM {{runs}}
), ages AS (
    SELECT record_id, max(utc_time) AS last_install,
           min((epoch_us(latest_start) - epoch_us(utc_time)) // 86400000000)::INT AS age_days
    FROM {{timed_entries}} JOIN clock ON utc_time <= latest_start
    GROUP BY record_id
)
SELECT uuid, server_group, owner, last_install, age_days,
       CASE WHEN age_days IS NOT NULL THEN rank() OVER (PARTITION BY server_group ORDER BY age_days DESC NULLS LAST) END
           AS group_rank
FROM {{fleet}} LEFT JOIN ages USING (record_id)
