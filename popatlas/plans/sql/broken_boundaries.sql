-- Area relations whose ways do not close into rings, with the first fault.
WITH areas AS (
    SELECT id, tags, list_distinct([m.ref FOR m IN members IF m.type = 'way']) AS way_ids
    FROM $current_relations
    WHERE tags['type'] IN ('boundary', 'multipolygon')
      AND list_has_any(map_keys(tags), ['admin_level', 'boundary', 'population', 'name', 'place'])
), members AS (
    SELECT m.id, way_id, status, n_vertices, list_sort([refs[1], refs[-1]]) AS ends
    FROM (SELECT id, unnest(way_ids) AS way_id FROM areas) m
    LEFT JOIN $assemble_ways USING (way_id)
    LEFT JOIN $current_ways w ON w.id = way_id
), junctions AS (
    SELECT id, node, count(*) AS n FROM (SELECT id, unnest(ends) AS node FROM members) GROUP BY ALL
), faults AS (
    SELECT id, 1 AS precedence, 'no_ways' AS reason, NULL::BIGINT AS culprit FROM areas WHERE len(way_ids) = 0
    UNION SELECT id, 2, 'missing_way', way_id FROM members WHERE status IS NULL
    UNION SELECT id, 3, 'bad_way', way_id FROM members WHERE status <> 'ok'
    UNION SELECT id, 4, 'branch', node FROM junctions WHERE n > 2
    UNION SELECT id, 5, 'gap', node FROM junctions WHERE n = 1
    UNION SELECT id, 6, 'tiny_ring', NULL FROM members GROUP BY id, ends
          HAVING (ends[1] = ends[2] OR count(*) = 2) AND sum(n_vertices - 1) < 3
)
SELECT id AS relation_id, tags['name'] AS name, tags['admin_level'] AS admin_level, reason,
       len(way_ids)::INT AS n_ways, [c FOR c IN list(culprit ORDER BY culprit) IF c IS NOT NULL] AS culprits
FROM areas JOIN (SELECT * FROM faults QUALIFY precedence = min(precedence) OVER (PARTITION BY id)) USING (id)
GROUP BY 1, 2, 3, 4, 5
