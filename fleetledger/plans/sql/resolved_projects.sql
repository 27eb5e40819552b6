-- The requested identifiers in order of first mention, each with the project it names.
WITH items AS (
    SELECT request_id, generate_subscripts(string_split(identifiers, ','), 1) AS place,
           regexp_replace(unnest(string_split(identifiers, ',')), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
               AS identifier
    FROM project_requests
), wanted AS (
    SELECT identifier, row_number() OVER (ORDER BY min([request_id, place])) AS position
    FROM items WHERE identifier <> '' GROUP BY identifier
)
SELECT position, identifier, CASE readable WHEN true THEN 'ok' WHEN false THEN 'forbidden' ELSE 'not_found' END
       AS status,
       project_id, coalesce(path_with_namespace, identifier) AS project
FROM wanted LEFT JOIN projects
  ON identifier = CASE WHEN regexp_full_match(identifier, '[0-9]+') THEN project_id::VARCHAR
      ELSE path_with_namespace END
QUALIFY row_number() OVER (PARTITION BY position ORDER BY project_id) = 1
