-- The distinct shapes without a density.
SELECT min(polygon_id) AS polygon_id, d.name, d.way_area, count(*)::INT AS n_merged, '#ff8c00' AS fill,
       rank() OVER (ORDER BY d.way_area DESC) AS draw_rank
FROM $density_table d JOIN map_polygons USING (polygon_id)
WHERE population_per_km2 IS NULL
GROUP BY way, d.way_area, d.name
