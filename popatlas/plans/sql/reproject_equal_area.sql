-- Every ring in EPSG:3035. The constants are GRS80's eccentricity, q at the pole, the authalic latitude of
-- the centre, the authalic radius and the factor D, in the notation of Snyder's manual.
WITH constants AS (
    SELECT 0.08181919104281579e0 AS e, 1.9955310874809387e0 AS qp, 0.9053975168158784e0 AS beta0,
           6371007.1808835175e0 AS rq, 1.0004253945280137e0 AS d
), vertices AS (
    SELECT polygon_id, ring_no, osm_id, i,
           v.x / 6378137 - radians(10) AS lon,
           sin(atan(sinh(v.y / 6378137))) AS s,
           asin((1 - e * e) * (s / (1 - e * e * s * s) - ln((1 - e * s) / (1 + e * s)) / (2 * e)) / qp) AS beta,
           rq * sqrt(2 / (1 + sin(beta0) * sin(beta) + cos(beta0) * cos(beta) * cos(lon))) AS b,
           4321000 + b * d * cos(beta) * sin(lon) AS east,
           3210000 + b / d * (cos(beta0) * sin(beta) - sin(beta0) * cos(beta) * cos(lon)) AS north
    FROM (SELECT * EXCLUDE (ring), unnest(ring) AS v, generate_subscripts(ring, 1) AS i FROM $polygon_rings), constants
), triangles AS (
    SELECT *, (east - first(east) OVER along) * (lead(north) OVER along - first(north) OVER along)
            - (north - first(north) OVER along) * (lead(east) OVER along - first(east) OVER along) AS doubled
    FROM vertices WINDOW along AS (PARTITION BY polygon_id, ring_no ORDER BY i)
)
SELECT polygon_id, ring_no, osm_id, list(east ORDER BY i) AS eastings, list(north ORDER BY i) AS northings,
       abs(fsum(doubled)) / 2e6 AS ring_km2
FROM triangles GROUP BY ALL
