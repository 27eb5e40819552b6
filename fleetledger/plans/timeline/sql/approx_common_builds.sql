SELECT package, version, release, arch, count(*) AS entries
FROM {{entries}}
GROUP BY package, version, release, arch
QUALIFY count(*) >= 0.0045 * sum(count(*)) OVER ()
