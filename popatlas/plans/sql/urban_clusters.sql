-- Connected groups of municipalities with at least 320 inhabitants per km².
WITH RECURSIVE dense AS (
    SELECT * FROM $boundary_population WHERE admin_level = '8' AND n_values = 1 AND population_per_km2 >= 320
), links AS MATERIALIZED (
    SELECT unnest([osm_id_a, osm_id_b]) AS a, unnest([osm_id_b, osm_id_a]) AS b FROM $boundary_adjacency
), reached AS (
    SELECT osm_id, osm_id AS other FROM dense
    UNION
    SELECT reached.osm_id, b FROM reached JOIN links ON a = other JOIN dense ON dense.osm_id = b
)
SELECT osm_id, cluster_id, count(*) OVER members AS n_members,
       (sum(population) OVER members)::BIGINT AS cluster_population, sum(area_km2) OVER members AS cluster_km2,
       cluster_population / cluster_km2 AS cluster_density
FROM dense JOIN (SELECT osm_id, min(other) AS cluster_id FROM reached GROUP BY osm_id) USING (osm_id)
WINDOW members AS (PARTITION BY cluster_id)
