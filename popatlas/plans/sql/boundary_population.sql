-- The populations of each boundary, with their source.
WITH polygons AS (SELECT 0 AS moment, * FROM map_polygons), points AS (SELECT 0 AS moment, * FROM map_points)
SELECT osm_id, name, admin_level, population, area_km2, population_per_km2,
       if(population IS NULL, 'none', if(n = 1, 'single', 'multi') || if(own IS NULL, '_place', '_tag')) AS source,
       point_id, (count(population) OVER (PARTITION BY osm_id))::INT AS n_values
FROM $dated_populations
