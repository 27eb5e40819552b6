-- The servers of the sound snapshot files.
SELECT file_id, position, object->>'uuid' AS uuid, object->>'naam' AS naam, object->>'name' AS name,
       object->>'group' AS server_group, object->>'email' AS email, object->>'owner' AS owner, object->>'sl' AS sl,
       CASE object->>'managed' WHEN 'true' THEN true WHEN 'false' THEN false END AS managed,
       list_transform(json_extract(object, '$.extra_packages[*]'), lambda e: {
           'name': e->>'name', 'version': e->>'version', 'release': e->>'release', 'arch': e->>'arch',
           'installtime': e->>'installtime'
       }) AS packages
FROM {{file_objects}}
WHERE feed = 'inventory'
