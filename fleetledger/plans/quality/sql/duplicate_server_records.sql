SELECT run_id, uuid, count(*) AS records, max(record_id) AS winner_record_id,
       count(DISTINCT (naam, name, server_group, email, owner, sl, managed, list_transform(
           coalesce(extra_packages, []), lambda e: [e.name, e.version, e.release, e.arch, e.installtime]))) AS variants,
       count(DISTINCT nullif(hostname, '')) AS hostnames,
       CASE WHEN hostnames > 1 THEN 'clone' WHEN variants > 1 THEN 'conflict' ELSE 'repeat' END AS kind
FROM {{records}}
WHERE uuid IS NOT NULL
GROUP BY run_id, uuid
HAVING count(*) > 1
