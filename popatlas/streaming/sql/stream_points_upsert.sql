-- The point table after all node changes.
SELECT id AS osm_id, version, tags['admin_level'] AS admin_level, tags['boundary'] AS boundary,
       tags['population'] AS population, tags['name'] AS name, tags['place'] AS place,
       round(6378137 * radians(lon), 2) AS x, round(6378137 * asinh(tan(radians(lat))), 2) AS y
FROM $winning_rows
WHERE element_type = 'node' AND action IS DISTINCT FROM 'delete' AND lon IS NOT NULL AND abs(lat) <= 85.05112877980659
  AND coalesce(admin_level, boundary, population, name, place) IS NOT NULL
