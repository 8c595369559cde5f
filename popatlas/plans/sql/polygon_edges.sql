-- Every edge of every polygon, from a to b.
SELECT polygon_id, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM $polygon_rings
