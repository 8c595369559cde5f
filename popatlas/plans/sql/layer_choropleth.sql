-- The polygons with a density, in their colour classes.
SELECT polygon_id, population, name, way_area, population_per_km2, class_id, fill,
       rank() OVER (ORDER BY way_area DESC) AS draw_rank
FROM $coloured_density WHERE class_id IS NOT NULL
