-- The highest version of every element, in one table.
SELECT 'node' AS element_type, * FROM $current_nodes
UNION ALL BY NAME SELECT 'way' AS element_type, * FROM $current_ways
UNION ALL BY NAME SELECT 'relation' AS element_type, * FROM $current_relations
