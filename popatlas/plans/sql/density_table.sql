-- Inhabitants per km² for each polygon and population of a boundary.
WITH polygons AS (SELECT 0 AS moment, * FROM map_polygons), points AS (SELECT 0 AS moment, * FROM map_points)
SELECT * EXCLUDE (moment, admin_level) FROM $dated_density
