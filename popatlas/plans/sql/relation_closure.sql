-- All chains of subarea members, by their shortest length.
WITH RECURSIVE links AS (
    SELECT DISTINCT id, m.ref
    FROM (SELECT id, unnest(members) AS m FROM $current_relations)
    WHERE m.type = 'relation' AND m.role = 'subarea' AND m.ref IN (SELECT id FROM osm_relations)
), chains AS (
    SELECT id, [ref] AS path FROM links
    UNION
    SELECT chains.id, list_append(path, ref) FROM chains JOIN links ON links.id = path[-1] WHERE NOT list_contains(path, ref)
)
SELECT id AS ancestor_id, path[-1] AS descendant_id, min(len(path))::INT AS depth FROM chains GROUP BY ALL
