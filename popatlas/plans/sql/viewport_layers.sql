-- The visible layers of each request, with the number of their features in its window.
WITH members AS (
    SELECT 1 AS layer, 'polygon' AS kind, polygon_id AS feature_id FROM $layer_unknown
    UNION ALL SELECT 4, 'line', line_id FROM $layer_borders
    UNION ALL SELECT unnest([7] || if(population IS NULL, [], [2, 3]) || if(flags IS NULL, [], [6])), 'polygon', polygon_id
              FROM $density_table
), shown AS (
    SELECT *, scale * r / 0.00028 AS scale_denominator,
           unnest([1, 2, 4, 6] || if(scale_denominator < 400000, [3, 7], [])) AS layer_no
    FROM $viewport_windows
)
SELECT viewport_id, layer_no, scale_denominator, v.xmin, v.ymin, v.xmax, v.ymax, count(feature_id) AS n_features
FROM shown v
LEFT JOIN (FROM members JOIN $feature_boxes USING (kind, feature_id)) f
    ON layer = layer_no AND f.xmin <= v.xmax AND f.xmax >= v.xmin AND f.ymin <= v.ymax AND f.ymax >= v.ymin
GROUP BY ALL
