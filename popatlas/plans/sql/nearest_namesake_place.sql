-- The nearest populated namesake on or outside each unknown boundary, within 10 km.
WITH distances AS (
    SELECT osm_id, name, point_id, number,
           least(greatest(((x - a.x) * (b.x - a.x) + (y - a.y) * (b.y - a.y))
                          / nullif((b.x - a.x) ** 2 + (b.y - a.y) ** 2, 0), 0), 1) AS t,
           sqrt((x - a.x - t * (b.x - a.x)) ** 2 + (y - a.y - t * (b.y - a.y)) ** 2) AS metres
    FROM $density_table JOIN $polygon_edges USING (polygon_id) JOIN $settlements USING (name)
    ANTI JOIN (FROM $points_inside JOIN $boundary_polygons USING (polygon_id)) USING (osm_id, point_id)
    WHERE population IS NULL AND number IS NOT NULL
)
SELECT osm_id, name, point_id, number AS population, round(metres, 3) AS distance_m
FROM distances WHERE metres <= 10000
QUALIFY row_number() OVER (PARTITION BY osm_id ORDER BY round(metres, 9), point_id) = 1
