WITH judged AS (
    SELECT *, coalesce(
        inventory_status = 'MISSING' AND epoch_us(max(last_seen) OVER ()) - epoch_us(last_seen) > 14 * 86400000000,
        false
    ) AS newly_retired, if(newly_retired, 'DECOMMISSIONED', inventory_status) AS status
    FROM db_servers
), links AS (
    SELECT server_id, count(*) AS links FROM db_server_packages GROUP BY server_id
)
SELECT server_id, hostname, status AS inventory_status, timezone('UTC', last_seen) AS last_seen, newly_retired,
       if(status = 'DECOMMISSIONED', 0, coalesce(links, 0)) AS links_kept,
       if(status = 'DECOMMISSIONED', coalesce(links, 0), 0) AS links_archived
FROM judged LEFT JOIN links USING (server_id)
