-- The rings of the polygons with a density.
SELECT polygon_id, population, ring_no, (count(*) + 1)::INT AS n_vertices,
       sum(sqrt((b.x - a.x) ** 2 + (b.y - a.y) ** 2)) AS length_m, '#ffffff' AS stroke, draw_rank
FROM $layer_choropleth JOIN $polygon_edges USING (polygon_id)
GROUP BY ALL
