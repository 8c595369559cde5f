-- The names of at least a thousandth of the named points.
SELECT name, count(*) AS n_points FROM map_points WHERE name IS NOT NULL
GROUP BY name HAVING 1000 * n_points >= (SELECT count(name) FROM map_points)
