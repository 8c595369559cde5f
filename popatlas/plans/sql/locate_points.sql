-- The boundary of each level that holds a point.
SELECT q.osm_id AS point_id,
       first(p.osm_id ORDER BY way_area, p.osm_id DESC) FILTER (p.admin_level = '2') AS country_id,
       first(p.osm_id ORDER BY way_area, p.osm_id DESC) FILTER (p.admin_level = '4') AS state_id,
       first(p.osm_id ORDER BY way_area, p.osm_id DESC) FILTER (p.admin_level = '6') AS district_id,
       first(p.osm_id ORDER BY way_area, p.osm_id DESC) FILTER (p.admin_level = '8') AS municipality_id,
       count(polygon_id)::INT AS n_polygons
FROM map_points q
LEFT JOIN (
    SELECT * EXCLUDE (way) FROM map_polygons JOIN $points_inside USING (polygon_id)
    WHERE boundary = 'administrative' AND admin_level IN ('2', '4', '6', '8')
) p ON p.point_id = q.osm_id
GROUP BY q.osm_id
