-- The matched population texts of multi-polygon boundaries that have no number of their own.
SELECT osm_id, name, point_population AS population, count(*) AS n_matches,
       (sum(n_matches) OVER (PARTITION BY osm_id))::BIGINT AS n_boundary_matches,
       n_matches = 1 AS unique_value, n_boundary_matches = 1 AS unique_place
FROM $place_matches
WHERE point_id IS NOT NULL AND polygon_id IN (
    SELECT polygon_id FROM $boundary_polygons p
    QUALIFY count(*) OVER (PARTITION BY p.osm_id) > 1 AND regexp_full_match(p.population, '[0-9]+') IS NOT TRUE)
GROUP BY osm_id, name, point_population
