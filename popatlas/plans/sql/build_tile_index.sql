-- The tiles of zooms 0 to 12 that each feature of the map meets with its box.
WITH boxes AS (
    SELECT *, range::INT AS z FROM $feature_boxes, range(13)
    WHERE kind = 'polygon' AND feature_id IN (SELECT polygon_id FROM $density_table)
       OR kind = 'line' AND feature_id IN (SELECT line_id FROM $layer_borders)
)
SELECT kind, feature_id, z, x, y, x // 2 AS meta_x, y // 2 AS meta_y FROM $box_tiles
