-- The highest version of each node.
SELECT * FROM osm_nodes QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
