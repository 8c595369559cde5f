-- Every pair of a polygon and a point strictly inside it, by a ray to the north within strips of 1 km.
WITH candidates AS MATERIALIZED (
    SELECT feature_id AS polygon_id, p.osm_id AS point_id, x, y, floor(x / 1000)::BIGINT AS strip
    FROM (FROM $feature_boxes WHERE kind = 'polygon')
    JOIN (SELECT osm_id, way.x, way.y FROM map_points) p ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax
), sides AS (
    SELECT *, unnest(generate_series(floor(least(a.x, b.x) / 1000)::BIGINT, floor(greatest(a.x, b.x) / 1000)::BIGINT)) AS strip
    FROM $polygon_edges
)
SELECT polygon_id, point_id
FROM candidates JOIN sides USING (polygon_id, strip)
WHERE x BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
GROUP BY ALL
HAVING count(*) FILTER ((a.x > x) <> (b.x > x) AND y - a.y < (x - a.x) * (b.y - a.y) / (b.x - a.x)) % 2 = 1
   AND NOT bool_or((y - a.y) * (b.x - a.x) = (x - a.x) * (b.y - a.y) AND y BETWEEN least(a.y, b.y) AND greatest(a.y, b.y))
