-- National border lines chained by their ends.
WITH RECURSIVE ends AS (
    SELECT line_id, metres, unnest([way[1], way[-1]]) AS spot FROM $border_ways WHERE admin_level = '2'
), reached AS (
    SELECT line_id, line_id AS other FROM ends
    UNION
    SELECT reached.line_id, b.line_id FROM reached JOIN ends a ON a.line_id = other JOIN ends b USING (spot)
)
SELECT chain_id, count(*) // 2 AS n_lines, sum(metres) / 2 AS length_m,
       count(*) FILTER (n = 1) AS n_loose_ends, count(DISTINCT spot) FILTER (n >= 3) AS n_junctions
FROM (SELECT *, count(*) OVER (PARTITION BY spot) AS n FROM ends)
JOIN (SELECT line_id, min(other) AS chain_id FROM reached GROUP BY line_id) USING (line_id)
GROUP BY chain_id
