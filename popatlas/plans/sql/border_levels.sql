-- Border ways by level, in drawing order.
SELECT admin_level, count(*) AS n_lines, sum(metres) AS length_m,
       (row_number() OVER (ORDER BY admin_level DESC NULLS FIRST))::INT AS draw_rank
FROM $border_ways GROUP BY admin_level
