-- Boundaries whose own population differs from that of a matched place.
SELECT osm_id, point_id, name, admin_level, try_cast(population AS INT) AS own_population, number AS point_population,
       own_population::BIGINT - number AS difference,
       greatest(own_population, number) / nullif(least(own_population, number), 0) AS ratio
FROM $boundary_polygons JOIN $points_inside USING (polygon_id) JOIN $settlements USING (point_id, name)
WHERE regexp_full_match(population, '[0-9]+') AND own_population <> number
