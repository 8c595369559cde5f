-- Sound, tagged ways as polygons if they are closed places, else as lines.
WITH ways AS (
    SELECT *, [6378137 * radians(lon) FOR lon IN lons] AS xs, [6378137 * asinh(tan(radians(lat))) FOR lat IN lats] AS ys
    FROM $assemble_ways JOIN $current_ways ON id = way_id
    WHERE status = 'ok'
)
SELECT id AS osm_id, if(closed AND tags['place'] IS NOT NULL, 'polygon', 'line') AS kind,
       tags['admin_level'] AS admin_level, tags['boundary'] AS boundary, tags['population'] AS population,
       tags['name'] AS name, tags['place'] AS place, n_vertices, length_m,
       if(kind = 'polygon', abs(list_sum([
           (xs[i] - xs[1]) * (ys[i + 1] - ys[1]) - (xs[i + 1] - xs[1]) * (ys[i] - ys[1]) FOR i IN range(1, len(xs))
       ])) / 2, NULL)::FLOAT AS way_area,
       list_min(xs) AS xmin, list_min(ys) AS ymin, list_max(xs) AS xmax, list_max(ys) AS ymax
FROM ways
WHERE coalesce(admin_level, boundary, population, name, place) IS NOT NULL
