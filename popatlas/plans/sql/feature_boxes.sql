-- The box of every polygon, line and point.
SELECT kind, feature_id, osm_id, name, min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax
FROM (
    SELECT 'polygon' AS kind, polygon_id AS feature_id, osm_id, name, unnest(flatten(way)) AS v FROM map_polygons
    UNION ALL SELECT 'line', line_id, osm_id, name, unnest(way) FROM map_lines
    UNION ALL SELECT 'point', osm_id, osm_id, name, way FROM map_points
)
GROUP BY ALL
