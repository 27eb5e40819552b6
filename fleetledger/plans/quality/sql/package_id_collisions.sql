SELECT run_id, doc_id, count(DISTINCT (uuid, package, version, release, arch)) AS tuples, count(*) AS entries
FROM {{timed_entries}}
GROUP BY run_id, doc_id
HAVING tuples > 1
