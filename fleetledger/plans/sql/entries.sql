-- Every package list entry, with its record's fields.
SELECT record_id, run_id, uuid, naam, server_group, email, owner, sl, managed, place::INT AS position,
       entry.name AS package, entry.version, entry.release, entry.arch, entry.installtime
FROM (
    SELECT *, unnest(extra_packages) AS entry, generate_subscripts(extra_packages, 1) AS place
    FROM server_snapshots
)
