-- Crowds of points: cores have four others within 200 m.
WITH RECURSIVE near AS MATERIALIZED (
    SELECT p.osm_id AS a, q.osm_id AS b
    FROM map_points p JOIN map_points q ON q.way.x BETWEEN p.way.x - 201 AND p.way.x + 201
    WHERE sqrt((p.way.x - q.way.x) ** 2 + (p.way.y - q.way.y) ** 2) <= 200
), cores AS MATERIALIZED (
    SELECT a AS osm_id FROM near GROUP BY a HAVING count(*) > 4
), reached AS (
    SELECT osm_id, osm_id AS seed FROM cores
    UNION
    SELECT b, seed FROM reached JOIN cores USING (osm_id) JOIN near ON a = osm_id WHERE seed <= osm_id
)
SELECT osm_id,
       CASE WHEN osm_id IN (FROM cores) THEN 'core' WHEN min(seed) IS NULL THEN 'noise' ELSE 'edge' END AS role,
       min(seed) AS cluster_id
FROM map_points LEFT JOIN reached USING (osm_id)
GROUP BY osm_id
