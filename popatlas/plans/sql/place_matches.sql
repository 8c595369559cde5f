-- Each boundary polygon with the numbered places of its name inside it.
SELECT p.polygon_id, osm_id, p.name, point_id, point_population
FROM $boundary_polygons p
LEFT JOIN (FROM $points_inside JOIN $settlements USING (point_id)) m
    ON m.polygon_id = p.polygon_id AND m.name = p.name AND regexp_full_match(point_population, '[0-9]+')
