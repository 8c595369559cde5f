-- Boundaries and places, with the ways and nodes that they need.
WITH elements AS (
    SELECT *, (tags['boundary'] = 'administrative' OR tags['place'] IS NOT NULL) IS TRUE AS wanted
    FROM $current_elements
), members AS (
    SELECT unnest(members, recursive := true) FROM elements WHERE wanted
), kept AS (
    SELECT * FROM elements
    WHERE wanted OR EXISTS (FROM members WHERE type = element_type AND ref = id AND type <> 'relation')
)
SELECT element_type, id, version, wanted FROM kept
UNION
SELECT element_type, id, version, wanted FROM elements
WHERE element_type = 'node' AND id IN (SELECT unnest(refs) FROM kept)
