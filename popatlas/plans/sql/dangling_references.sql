-- References to elements that the extract lacks.
WITH uses AS (
    SELECT 'way' AS from_type, id AS from_id, 'node' AS to_type, unnest(refs) AS to_id,
           generate_subscripts(refs, 1) AS i
    FROM $current_ways
    UNION ALL
    SELECT 'relation', id, unnest(members).type, unnest(members).ref, generate_subscripts(members, 1)
    FROM $current_relations
), present AS (
    SELECT 'node' AS to_type, id AS to_id FROM osm_nodes
    UNION SELECT 'way', id FROM osm_ways
    UNION SELECT 'relation', id FROM osm_relations
)
SELECT from_type, from_id, to_type, to_id, count(*)::INT AS n_refs, (min(i) - 1)::INT AS first_position
FROM uses ANTI JOIN present USING (to_type, to_id)
GROUP BY ALL
