WITH counts AS (
    SELECT owner, package, count(*) AS servers FROM {{holdings}} GROUP BY ALL
)
SELECT owner, row_number() OVER (PARTITION BY owner ORDER BY servers DESC, package)::INT AS rank, package, servers,
       servers / (SELECT count(*) FROM {{fleet}} f WHERE f.owner IS NOT DISTINCT FROM counts.owner) AS share
FROM counts
QUALIFY rank <= 10
