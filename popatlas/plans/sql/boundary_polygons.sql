-- The polygons of states, districts and municipalities.
SELECT * FROM map_polygons WHERE boundary = 'administrative' AND admin_level IN ('4', '6', '8')
