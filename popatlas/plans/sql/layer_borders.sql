-- The red layer of national borders.
SELECT line_id, w.osm_id, len(way)::INT AS n_vertices, metres AS length_m, xmin, ymin, xmax, ymax, '#ff0000' AS stroke
FROM $border_ways w JOIN $feature_boxes ON kind = 'line' AND feature_id = line_id
WHERE admin_level = '2'
