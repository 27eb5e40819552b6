WITH seen AS (
    SELECT record_id, row_number() OVER in_order AS number, lead(run_id) OVER in_order AS next_run
    FROM {{sightings}}
    WINDOW in_order AS (PARTITION BY uuid ORDER BY run_id)
), listed AS (
    SELECT *, number - dense_rank() OVER (PARTITION BY uuid, package, version, release, arch ORDER BY number) AS series
    FROM {{entries}} JOIN seen USING (record_id)
)
SELECT uuid, package, version, release, arch, min(run_id) AS first_run, max(run_id) AS last_run,
       count(DISTINCT run_id) AS sightings, last(next_run ORDER BY run_id) AS closed_run
FROM listed
GROUP BY uuid, package, version, release, arch, series
