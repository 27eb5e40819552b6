WITH RECURSIVE pairs AS (
    SELECT DISTINCT lower(uuid) AS uuid, nullif(lower(hostname), '') AS host FROM {{records}} WHERE uuid <> ''
), reachable(uuid, other) AS (
    SELECT uuid, uuid FROM pairs
    UNION
    SELECT r.uuid, far.uuid FROM reachable r JOIN pairs near ON near.uuid = r.other JOIN pairs far USING (host)
)
SELECT r.uuid, min(other) AS cluster, count(DISTINCT other) AS uuids, count(DISTINCT host) AS hostnames
FROM reachable r JOIN pairs ON pairs.uuid = other
GROUP BY r.uuid
