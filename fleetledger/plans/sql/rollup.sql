-- Counts per run and ownership bucket.
SELECT run_id, server_group, owner, email, sl, managed, count(*) AS server_count,
       sum(package_count)::BIGINT AS package_count,
       len(list_distinct(flatten(list(list_transform(coalesce(extra_packages, []), lambda e: [e.name])))))
           AS unique_package_count
FROM {{records}}
GROUP BY run_id, server_group, owner, email, sl, managed
