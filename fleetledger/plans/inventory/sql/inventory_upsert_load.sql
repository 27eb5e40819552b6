WITH flat AS (
    SELECT uuid FROM {{timed_entries}}
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY run_id DESC, record_id DESC, position DESC) = 1
)
SELECT record_id, uuid, naam, server_group, email, owner, sl, managed, package_count,
       CASE WHEN uuid IS NOT NULL THEN (SELECT count(*) FROM flat WHERE flat.uuid = s.uuid) END AS package_rows
FROM {{records}} s
QUALIFY uuid IS NULL OR row_number() OVER (PARTITION BY uuid ORDER BY run_id DESC, record_id DESC) = 1
