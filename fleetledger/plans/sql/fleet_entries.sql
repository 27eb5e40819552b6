-- The list entries of the servers of the latest run.
SELECT * FROM {{entries}} WHERE record_id IN (SELECT record_id FROM {{fleet}})
