-- The densest and the sparsest boundaries.
SELECT DISTINCT flags, osm_id, b.name, admin_level, population, b.area_km2, b.population_per_km2
FROM $boundary_population b JOIN $density_table USING (osm_id, population)
WHERE flags IS NOT NULL
