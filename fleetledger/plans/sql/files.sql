-- The landed files; "objects" is null unless the body is one JSON array of objects.
WITH parsed AS (
    SELECT file_id, feed, CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS document FROM landed_files
)
SELECT file_id, feed,
       CASE WHEN json_type(document) = 'ARRAY'
                 AND len(list_filter(json_type(document, '$[*]'), lambda t: t IS DISTINCT FROM 'OBJECT')) = 0
            THEN json_extract(document, '$[*]') END AS objects
FROM parsed
