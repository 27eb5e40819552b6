WITH timed AS (
    SELECT project_id, left(merged_at, 7) AS month, list_transform([created_at, merged_at], lambda t:
        CASE WHEN regexp_full_match(
                 t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-][01]\d:[0-5]\d)')
             THEN epoch_us(try_cast(t AS TIMESTAMPTZ)) END) AS micros,
        micros[2] - micros[1] AS took
    FROM {{requests}}
    WHERE state = 'merged' AND created_on IS NOT NULL
)
SELECT project_id, month, count(*) AS merged, sum(took) / count(*) / 3600000000 AS mean_hours,
       round(quantile_cont(took, 0.5), 1) / 3600000000 AS median_hours,
       round(quantile_cont(took, 0.9), 1) / 3600000000 AS p90_hours
FROM timed
WHERE took >= 0
GROUP BY ALL
