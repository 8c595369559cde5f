-- The points whose kind lets them lend a population, with that population as a number if it is usable.
SELECT osm_id AS point_id, name, population AS point_population, way.x, way.y,
       if(regexp_full_match(population, '[0-9]+'), try_cast(population AS INT), NULL) AS number
FROM map_points WHERE place IN ('municipality', 'borough', 'suburb', 'city', 'town', 'village')
