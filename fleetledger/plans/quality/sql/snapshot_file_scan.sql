SELECT * FROM {{file_servers}}
