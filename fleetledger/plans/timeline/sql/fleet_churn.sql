WITH days AS (
    SELECT snapshot_date, list(uuid) AS today FROM {{daily_sightings}} GROUP BY snapshot_date
), compared AS (
    SELECT *, coalesce(lag(today) OVER (ORDER BY snapshot_date), []) AS yesterday,
           coalesce(flatten(list(today) OVER (ORDER BY snapshot_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
               [])
               AS ever_before
    FROM days
)
SELECT snapshot_date, len(today) AS present, len(today) - len(list_intersect(today, ever_before)) AS first_seen,
       len(list_intersect(today, ever_before)) - len(list_intersect(today, yesterday)) AS returned,
       len(yesterday) - len(list_intersect(today, yesterday)) AS gone
FROM compared
