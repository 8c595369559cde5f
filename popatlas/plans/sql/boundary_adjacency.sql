-- Boundaries of one level that have identical edges.
WITH owned AS (
    SELECT DISTINCT osm_id, admin_level, least(a, b) AS p, greatest(a, b) AS q
    FROM map_polygons JOIN $polygon_edges USING (polygon_id)
    WHERE boundary = 'administrative' AND admin_level IN ('2', '4', '6', '8') AND a <> b
)
SELECT l.osm_id AS osm_id_a, r.osm_id AS osm_id_b, admin_level, count(*) AS n_edges,
       sum(sqrt((l.p.x - l.q.x) ** 2 + (l.p.y - l.q.y) ** 2)) AS length_m
FROM owned l JOIN owned r USING (admin_level, p, q)
WHERE l.osm_id < r.osm_id
GROUP BY ALL
