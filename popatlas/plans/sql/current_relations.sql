-- The highest version of each relation.
SELECT * FROM osm_relations QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
