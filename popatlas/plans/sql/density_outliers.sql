-- Municipalities ten times denser or sparser than the median of at least three neighbours.
WITH known AS MATERIALIZED (
    SELECT * FROM $boundary_population WHERE admin_level = '8' AND n_values = 1
), links AS MATERIALIZED (
    SELECT unnest([osm_id_a, osm_id_b]) AS a, unnest([osm_id_b, osm_id_a]) AS b FROM $boundary_adjacency
)
SELECT own.osm_id, own.name, own.population_per_km2, count(*)::INT AS n_neighbours,
       median(other.population_per_km2) AS neighbour_median,
       (own.population_per_km2 + 1) / (neighbour_median + 1) AS ratio
FROM links JOIN known own ON own.osm_id = a JOIN known other ON other.osm_id = b
GROUP BY 1, 2, 3
HAVING n_neighbours >= 3 AND (ratio >= 10 OR neighbour_median + 1 >= 10 * (own.population_per_km2 + 1))
