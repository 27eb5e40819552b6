WITH counts AS (
    SELECT run_id, package, version, count(DISTINCT (uuid, release, arch)) AS n
    FROM {{entries}} SEMI JOIN {{sightings}} USING (record_id)
    WHERE package IS NOT NULL
    GROUP BY ALL
)
SELECT run_id, package, sum(n)::BIGINT AS doc_count,
       coalesce(list({'key': version, 'doc_count': n} ORDER BY n DESC, version) FILTER (version IS NOT NULL), [])
           AS versions
FROM counts
GROUP BY run_id, package
