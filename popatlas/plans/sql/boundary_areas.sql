-- Each boundary's true area beside its Mercator area.
SELECT osm_id, max(name) AS name, max(admin_level) AS admin_level, count(*)::INT AS n_polygons,
       sum(len(way) - 1)::INT AS n_holes, sum(km2) AS area_km2, sum(way_area::DOUBLE) / 1e6 AS mercator_km2,
       mercator_km2 / nullif(area_km2, 0) AS inflation
FROM $boundary_polygons JOIN $polygon_areas USING (polygon_id)
GROUP BY osm_id
