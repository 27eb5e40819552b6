-- Every object of every sound landed file.
SELECT file_id, feed, generate_subscripts(objects, 1)::INT AS position, unnest(objects) AS object FROM {{files}}
