-- The tiles at zoom z of each row of the including statement's "boxes".
WITH ranges AS (
    SELECT *, [
        least(greatest(floor((pi() * 6378137 + metres) / (2 * pi() * 6378137) * 2 ** z), 0), 2 ** z - 1)::INT
        FOR metres IN [xmin, xmax, -ymax, -ymin]
    ] AS limits
    FROM boxes
)
SELECT *, unnest(generate_series(limits[3], limits[4]))::INT AS y
FROM (SELECT *, unnest(generate_series(limits[1], limits[2]))::INT AS x FROM ranges)
