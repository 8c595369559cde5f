-- The density table under the literal rules, with their repeated rows.
WITH parts AS (
    SELECT polygon_id, osm_id, name, admin_level, way_area, population AS tag,
           regexp_full_match(population, '[0-9]+') IS TRUE AS digits,
           count(*) OVER (PARTITION BY osm_id) AS n, sum(km2) OVER (PARTITION BY osm_id) AS area_km2
    FROM $boundary_polygons JOIN $polygon_areas USING (polygon_id)
), matched AS (
    SELECT parts.*, point_population FROM parts JOIN $place_matches USING (polygon_id)
), once AS (
    SELECT osm_id, point_population AS text FROM matched
    WHERE n > 1 AND NOT digits AND point_population IS NOT NULL
    GROUP BY ALL HAVING count(*) = 1
), chosen AS (
    SELECT p.polygon_id, p.tag AS text FROM parts p JOIN parts USING (osm_id) WHERE p.n > 1 AND p.digits
    UNION ALL SELECT polygon_id, text FROM matched JOIN once USING (osm_id) WHERE NOT digits
    UNION ALL SELECT polygon_id, coalesce(tag, point_population) FROM matched
              WHERE n = 1 AND (digits OR point_population IS NOT NULL)
), numbers AS (
    SELECT *, try_cast(regexp_extract(text, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1) AS INT) AS population
    FROM chosen JOIN parts USING (polygon_id)
), accepted AS (
    SELECT * FROM numbers QUALIFY bool_and(population IS NOT NULL AND area_km2 > 0) OVER (PARTITION BY osm_id)
    UNION ALL BY NAME
    SELECT * FROM parts ANTI JOIN numbers USING (osm_id) WHERE name IS NOT NULL AND admin_level <> '4'
)
SELECT polygon_id, osm_id, name, way_area, population, area_km2,
       round_even(population / area_km2, 0) + 0 AS population_per_km2,
       CASE population_per_km2 WHEN min(population_per_km2) OVER () THEN 'min'
                               WHEN max(population_per_km2) OVER () THEN 'max' END AS flags
FROM accepted
