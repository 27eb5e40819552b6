SELECT * FROM {{rollup}}
