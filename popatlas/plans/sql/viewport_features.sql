-- The polygons whose box meets each request's window.
SELECT viewport_id, feature_id AS polygon_id, osm_id,
       f.xmin >= v.xmin AND f.xmax <= v.xmax AND f.ymin >= v.ymin AND f.ymax <= v.ymax AS whole
FROM $viewport_windows v
LEFT JOIN (FROM $feature_boxes WHERE kind = 'polygon' AND feature_id IN (SELECT polygon_id FROM $density_table)) f
    ON f.xmin <= v.xmax AND f.xmax >= v.xmin AND f.ymin <= v.ymax AND f.ymax >= v.ymin
