-- Every list entry with its parsed install time and its id in the flat package table.
SELECT e.*, t.utc_time, t.local_time, t.status, t.reason,
       concat_ws('_', coalesce(uuid, 'None'), coalesce(package, 'None'), coalesce(version, 'None'),
                 coalesce(release, 'None'), coalesce(arch, 'None')) AS doc_id
FROM {{entries}} e JOIN {{install_times}} t ON e.installtime IS NOT DISTINCT FROM t.installtime
