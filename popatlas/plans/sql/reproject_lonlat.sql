-- Every ring in degrees.
SELECT polygon_id, ring_no, osm_id, [degrees(v.x / 6378137) FOR v IN ring] AS lons,
       [degrees(atan(sinh(v.y / 6378137))) FOR v IN ring] AS lats
FROM $polygon_rings
