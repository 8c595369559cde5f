-- A Mercator point for each tagged node on the map.
SELECT id AS osm_id, tags['admin_level'] AS admin_level, tags['boundary'] AS boundary,
       tags['population'] AS population, tags['name'] AS name, tags['place'] AS place,
       round(6378137 * radians(lon), 2) AS x, round(6378137 * asinh(tan(radians(lat))), 2) AS y
FROM $current_nodes
WHERE coalesce(admin_level, boundary, population, name, place) IS NOT NULL AND abs(lat) <= 85.05112877980659
