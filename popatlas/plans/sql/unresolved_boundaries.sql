-- Why each boundary shown as unknown has no population.
WITH namesakes AS (
    SELECT p.osm_id, s.point_id IS NOT NULL AS settlement, number
    FROM $boundary_polygons p JOIN $points_inside i USING (polygon_id)
    JOIN map_points q ON q.osm_id = i.point_id AND q.name = p.name
    LEFT JOIN $settlements s ON s.point_id = i.point_id
)
SELECT osm_id, name, admin_level, area_km2,
       (SELECT max(p.population) FROM $boundary_polygons p WHERE p.osm_id = b.osm_id) AS own_tag,
       count(settlement) AS n_namesakes,
       CASE WHEN area_km2 = 0 THEN 'zero_area' WHEN n_namesakes = 0 THEN 'no_namesake'
            WHEN NOT bool_or(settlement) THEN 'wrong_kind' WHEN count(number) = 0 THEN 'no_value'
            ELSE 'cancelled' END AS reason
FROM $boundary_population b LEFT JOIN namesakes USING (osm_id)
WHERE population IS NULL AND name IS NOT NULL AND admin_level <> '4'
GROUP BY b.osm_id, name, admin_level, area_km2
