-- The density table of each moment, for the including statement's "polygons" and "points".
SELECT moment, p.admin_level, polygon_id, osm_id, p.name, way_area, b.population, area_km2, population_per_km2,
       CASE population_per_km2
           WHEN min(population_per_km2) OVER (PARTITION BY moment) THEN 'min'
           WHEN max(population_per_km2) OVER (PARTITION BY moment) THEN 'max' END AS flags
FROM polygons p JOIN $dated_populations b USING (moment, osm_id)
WHERE boundary = 'administrative' AND p.admin_level IN ('4', '6', '8')
  AND (b.population IS NOT NULL OR b.name IS NOT NULL AND b.admin_level <> '4')
