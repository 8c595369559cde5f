-- The elements that reach into the default region, completed by their ways and nodes.
WITH nodes AS (
    SELECT *, lon BETWEEN 10.5 AND 15.5 AND lat BETWEEN 47 AND 55.2 AS direct FROM $current_nodes
), ways AS (
    SELECT *, list_has_any(refs, (SELECT list(id) FROM nodes WHERE direct)) IS TRUE AS direct FROM $current_ways
), members AS (
    SELECT id, tags['type'] AS relation_type, unnest(members, recursive := true) FROM $current_relations
), reaching AS (
    SELECT id FROM members
    WHERE type = 'node' AND ref IN (SELECT id FROM nodes WHERE direct)
       OR type = 'way' AND ref IN (SELECT id FROM ways WHERE direct)
), kept_ways AS (
    SELECT * FROM ways
    WHERE direct OR id IN (
        SELECT ref FROM members SEMI JOIN reaching USING (id)
        WHERE type = 'way' AND relation_type IN ('boundary', 'multipolygon'))
)
SELECT 'node' AS element_type, id, version, direct FROM nodes WHERE direct OR id IN (SELECT unnest(refs) FROM kept_ways)
UNION ALL SELECT 'way', id, version, direct FROM kept_ways
UNION ALL SELECT 'relation', id, version, true FROM $current_relations SEMI JOIN reaching USING (id)
