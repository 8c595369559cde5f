-- The density table per level at the start of each month from January to July 2024.
WITH moments AS (
    SELECT make_timestamp(2024, range, 1, 0, 0, 0) AS month_start, to_timestamp(epoch(month_start)) AS moment FROM range(1, 8)
), boundaries AS (
    SELECT moment, admin_level, osm_id, count(DISTINCT population) AS n, max(population) AS inhabitants,
           min(population_per_km2) AS lo, max(population_per_km2) AS hi
    FROM $edited_density GROUP BY ALL
)
SELECT month_start::DATE AS as_of, admin_level, count(*) FILTER (n > 0) AS n_known, count(*) FILTER (n = 0) AS n_unknown,
       count(*) FILTER (n > 1) AS n_ambiguous, coalesce(sum(inhabitants) FILTER (n = 1), 0)::BIGINT AS population,
       min(lo) AS min_density, max(hi) AS max_density
FROM boundaries JOIN moments USING (moment)
GROUP BY ALL
