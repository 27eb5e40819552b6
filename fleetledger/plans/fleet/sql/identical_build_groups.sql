WITH servers AS (
    SELECT uuid, list_sort(list_distinct(list_transform(
        coalesce(extra_packages, []), lambda e: [e.name, e.version, e.release, e.arch]))) AS software
    FROM {{fleet}}
)
SELECT uuid, min(uuid) OVER alike AS representative, count(*) OVER alike AS group_size, len(software)::INT AS builds
FROM servers
WINDOW alike AS (PARTITION BY software)
