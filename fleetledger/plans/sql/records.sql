-- Every snapshot record, with its host name and the length of its package list.
SELECT *, coalesce(nullif(name, ''), naam) AS hostname, coalesce(len(extra_packages), 0)::INT AS package_count
FROM server_snapshots
