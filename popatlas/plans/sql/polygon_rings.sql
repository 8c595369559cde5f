-- Every ring of every polygon.
SELECT polygon_id, osm_id, (generate_subscripts(way, 1) - 1)::INT AS ring_no, unnest(way) AS ring FROM map_polygons
