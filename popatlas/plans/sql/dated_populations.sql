-- The populations of each boundary and moment, for the including statement's "polygons" and "points".
WITH parts AS (
    SELECT * FROM polygons WHERE boundary = 'administrative' AND admin_level IN ('4', '6', '8')
), boundaries AS (
    SELECT moment, osm_id, max(name) AS name, max(admin_level) AS admin_level, count(*) AS n, sum(km2) AS area_km2,
           max(try_cast(population AS INT)) FILTER (regexp_full_match(population, '[0-9]+')) AS own
    FROM parts JOIN $polygon_areas USING (polygon_id)
    GROUP BY ALL
), texts AS (
    SELECT parts.moment, parts.osm_id, points.population AS text, count(*) AS matches, min(point_id) AS point_id
    FROM parts JOIN $points_inside USING (polygon_id)
    JOIN points ON points.osm_id = point_id AND points.name = parts.name AND points.moment = parts.moment
    WHERE points.place IN ('municipality', 'borough', 'suburb', 'city', 'town', 'village')
      AND regexp_full_match(points.population, '[0-9]+') AND try_cast(points.population AS INT) IS NOT NULL
    GROUP BY ALL
), found AS (
    SELECT moment, osm_id, own AS population, NULL::BIGINT AS point_id FROM boundaries WHERE own IS NOT NULL AND area_km2 > 0
    UNION ALL
    SELECT moment, osm_id, text::INT, min(point_id) FROM boundaries JOIN texts USING (moment, osm_id)
    WHERE own IS NULL AND area_km2 > 0 AND (n = 1 OR matches = 1)
    GROUP BY ALL
)
SELECT *, round_even(population / area_km2, 0) AS population_per_km2 FROM boundaries LEFT JOIN found USING (moment, osm_id)
