WITH changed AS (
    SELECT *, to_json([hostname, server_group, owner, email, sl, managed::VARCHAR]) AS attributes
    FROM {{sightings}}
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY uuid ORDER BY run_id)
)
SELECT uuid, row_number() OVER in_order::INT AS revision, run_id AS from_run, lead(run_id) OVER in_order AS to_run,
       hostname, server_group, owner, email, sl, managed
FROM changed
WINDOW in_order AS (PARTITION BY uuid ORDER BY run_id)
