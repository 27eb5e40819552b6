-- Every version that an entry or an advisory names, and its place in the order of versions.
SELECT label, row_number() OVER (ORDER BY list_transform(
    regexp_extract_all(label, '[0-9]+|[A-Za-z]+'),
    lambda s: CASE WHEN regexp_matches(s, '[0-9]') THEN 'n' || lpad(s, 500, '0') ELSE 'a' || s END
), label) AS place
FROM (SELECT version AS label FROM {{entries}} UNION SELECT unnest([first_affected, fixed_version]) FROM advisories)
