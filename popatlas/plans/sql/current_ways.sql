-- The highest version of each way.
SELECT * FROM osm_ways QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC) = 1
