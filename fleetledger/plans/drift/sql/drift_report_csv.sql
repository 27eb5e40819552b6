WITH flat AS (
    SELECT export_id, bucket.key AS package, bucket.doc_count AS total,
           len(bucket.versions.buckets)::INT AS total_versions_seen, unnest(bucket.versions.buckets) AS counted
    FROM (SELECT export_id, unnest(buckets) AS bucket FROM drift_exports)
)
SELECT export_id, package, counted.key AS version, counted.doc_count AS server_count,
       CASE WHEN total <> 0 THEN printf('%.2f', counted.doc_count / total * 100)::DOUBLE ELSE 0 END AS pct_of_package,
       total_versions_seen, CASE WHEN total_versions_seen > 1 THEN 'YES' ELSE 'NO' END AS drift_flag
FROM flat
