-- The elements under administrative boundaries, by mapper.
WITH boundaries AS (
    SELECT * FROM $current_relations WHERE tags['boundary'] = 'administrative'
), ways AS (
    SELECT b.id AS boundary_id, w.*
    FROM (SELECT id, unnest(members) AS m FROM boundaries) b JOIN $current_ways w ON m.type = 'way' AND m.ref = w.id
), uses AS (
    SELECT 'relation' AS kind, id AS boundary_id, id, user_id FROM boundaries
    UNION ALL SELECT 'way', boundary_id, id, user_id FROM ways
    UNION ALL SELECT 'node', boundary_id, id, user_id
              FROM (SELECT boundary_id, unnest(refs) AS id FROM ways) JOIN $current_nodes USING (id)
)
SELECT user_id, count(DISTINCT id) FILTER (kind = 'node') AS n_nodes, count(DISTINCT id) FILTER (kind = 'way') AS n_ways,
       count(DISTINCT id) FILTER (kind = 'relation') AS n_relations, count(DISTINCT boundary_id) AS n_boundaries
FROM uses GROUP BY user_id
