-- The true area of every polygon, less its holes.
SELECT polygon_id, sum(if(ring_no = 0, ring_km2, -ring_km2)) AS km2 FROM $reproject_equal_area GROUP BY polygon_id
