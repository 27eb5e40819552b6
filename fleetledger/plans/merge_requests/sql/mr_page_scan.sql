WITH listed AS (
    SELECT *, try_cast(object->>'project_id' AS BIGINT) AS project_id, try_cast(object->>'iid' AS BIGINT) AS iid
    FROM {{file_objects}}
    WHERE feed = 'mr_page' AND json_type(object, '$.project_id') LIKE '%BIGINT'
        AND json_type(object, '$.iid') LIKE '%BIGINT'
)
SELECT project_id, iid, object->>'title' AS title, object->>'state' AS state, object->>'$.author.username' AS author,
       object->>'created_at' AS created_at, object->>'merged_at' AS merged_at, object->>'updated_at' AS updated_at,
       object->>'$.merged_by.username' AS merged_by, object->>'web_url' AS web_url,
       count(*) OVER (PARTITION BY project_id, iid) AS copies
FROM listed
WHERE project_id IS NOT NULL AND iid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY project_id, iid ORDER BY file_id DESC, position DESC) = 1
