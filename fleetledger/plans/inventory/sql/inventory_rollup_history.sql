SELECT run_id, run_at, counts.* EXCLUDE (run_id)
FROM {{rollup}} counts JOIN {{runs}} USING (run_id)
