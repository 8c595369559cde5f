-- The ways that are administrative borders, with their lengths.
SELECT *, list_sum([
           sqrt((way[i + 1].x - way[i].x) ** 2 + (way[i + 1].y - way[i].y) ** 2) FOR i IN range(1, len(way))
       ]) AS metres
FROM map_lines WHERE boundary = 'administrative' AND osm_id > 0
