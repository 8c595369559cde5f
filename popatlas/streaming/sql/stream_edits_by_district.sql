-- Edits of points by day and district.
WITH homes AS (
    SELECT DISTINCT point_id, osm_id AS district_id
    FROM $points_inside JOIN $boundary_polygons USING (polygon_id) WHERE admin_level = '6'
)
SELECT make_timestamp(epoch_us(edited_at))::DATE AS edit_day, district_id, count(*) AS n_edits,
       count(*) FILTER (action = 'delete') AS n_deletes,
       count(try_cast(population AS INT)) FILTER (regexp_full_match(population, '[0-9]+')) AS n_with_population,
       count(DISTINCT user_id) AS n_mappers
FROM (SELECT DISTINCT * FROM tag_edits WHERE feature_kind = 'point') LEFT JOIN homes ON point_id = osm_id
GROUP BY ALL
