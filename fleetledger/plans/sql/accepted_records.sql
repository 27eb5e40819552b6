-- The record that decides each server's row in the relational import.
SELECT *, lower(uuid) AS server_id
FROM {{records}} JOIN {{runs}} USING (run_id)
WHERE hostname IS NOT NULL AND regexp_full_match(uuid, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
QUALIFY row_number() OVER (PARTITION BY lower(uuid) ORDER BY run_id DESC, record_id DESC) = 1
