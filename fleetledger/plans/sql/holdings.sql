-- The distinct package names of each server of the latest run.
SELECT DISTINCT uuid, server_group, owner, package FROM {{fleet_entries}} WHERE package IS NOT NULL
