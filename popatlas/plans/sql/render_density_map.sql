-- The default map, by a ray to the east from every pixel centre in a polygon's box.
WITH grid AS (
    SELECT 2 * 20037508.34e0 / (256 * 128) AS r,
           6378137 * radians(10.5) - 450 * r AS west, 6378137 * asinh(tan(radians(51.3))) + 600 * r AS north
), covered AS (
    SELECT polygon_id, px, py
    FROM $polygon_edges JOIN $feature_boxes ON kind = 'polygon' AND feature_id = polygon_id
    JOIN (SELECT range::INT AS py, north - (range + 0.5) * r AS y FROM range(1200), grid)
        ON y >= least(a.y, b.y) AND y < greatest(a.y, b.y)
    JOIN (SELECT range::INT AS px, west + (range + 0.5) * r AS x FROM range(900), grid) ON x BETWEEN xmin AND xmax
    WHERE x < a.x + (y - a.y) * (b.x - a.x) / (b.y - a.y)
    GROUP BY ALL HAVING count(*) % 2 = 1
)
SELECT px, py, osm_id, fill FROM covered JOIN $coloured_density USING (polygon_id)
QUALIFY row_number() OVER (PARTITION BY px, py ORDER BY class_id IS NULL, way_area, osm_id DESC, population DESC) = 1
