-- Each way as a line of its nodes' degrees, or the reason why it has none.
WITH ways AS (
    SELECT id, list_filter(refs, lambda r, i: i = 1 OR r <> refs[i - 1]) AS path FROM $current_ways
), vertices AS (
    SELECT w.id, i, lon, lat, 6378137 * radians(lon) AS x, 6378137 * asinh(tan(radians(lat))) AS y
    FROM (SELECT id, unnest(path) AS node, generate_subscripts(path, 1) AS i FROM ways) w
    JOIN $current_nodes n ON n.id = w.node AND abs(lat) <= 85.05112877980659
), steps AS (
    SELECT *, sqrt((x - lag(x) OVER along) ** 2 + (y - lag(y) OVER along) ** 2) AS step
    FROM vertices WINDOW along AS (PARTITION BY id ORDER BY i)
), found AS (
    SELECT id, count(*) AS n, list(lon ORDER BY i) AS all_lons, list(lat ORDER BY i) AS all_lats, sum(step) AS metres
    FROM steps GROUP BY id
)
SELECT id AS way_id,
       CASE WHEN len(path) < 2 THEN 'short' WHEN n = len(path) THEN 'ok' ELSE 'incomplete' END AS status,
       len(path)::INT AS n_vertices, (len(path) - coalesce(n, 0))::INT AS n_missing,
       len(path) >= 4 AND path[1] = path[-1] AS closed,
       if(status = 'ok', all_lons, NULL) AS lons, if(status = 'ok', all_lats, NULL) AS lats,
       if(status = 'ok', metres, NULL) AS length_m
FROM ways LEFT JOIN found USING (id)
