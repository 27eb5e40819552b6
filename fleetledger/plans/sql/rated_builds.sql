-- The complete builds of every sighting. A greater "newness" means a newer build.
WITH texts AS (
    SELECT DISTINCT unnest([version, release]) AS label FROM {{entries}}
), ranked AS (
    SELECT label, row_number() OVER (ORDER BY list_transform(
        regexp_extract_all(label, '[0-9]+|[A-Za-z]+'),
        lambda s: CASE WHEN regexp_matches(s, '[0-9]') THEN 'n' || lpad(s, 500, '0') ELSE 'a' || s END
    ), label) AS place
    FROM texts
)
SELECT uuid, run_id, package, arch, version, release, [v.place, r.place] AS newness
FROM {{entries}} JOIN ranked v ON v.label = version JOIN ranked r ON r.label = release
WHERE package IS NOT NULL AND arch IS NOT NULL AND record_id IN (SELECT record_id FROM {{sightings}})
