-- The rows of package_dimension_upsert, with null for each id that the job is free to choose.
SELECT name, min(package_id) AS package_id, min(package_id) IS NULL AS is_new
FROM db_packages FULL JOIN (SELECT DISTINCT package AS name FROM {{entries}} WHERE package IS NOT NULL) USING (name)
GROUP BY name
