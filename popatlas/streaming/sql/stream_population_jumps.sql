-- The edits that lose an imported population, or at least double or halve it.
WITH imported AS (
    SELECT feature_kind, osm_id, try_cast(population AS INT) AS old_population
    FROM (SELECT 'point' AS feature_kind, osm_id, population FROM map_points
          UNION SELECT 'polygon', osm_id, population FROM map_polygons)
    WHERE regexp_full_match(population, '[0-9]+') AND old_population IS NOT NULL
), edits AS (
    SELECT DISTINCT *, if(regexp_full_match(population, '[0-9]+'), try_cast(population AS INT), NULL)::BIGINT AS number
    FROM tag_edits WHERE action = 'modify'
)
SELECT feature_kind, osm_id, version, if(number IS NULL, 'lost', 'jump') AS alert, edited_at, user_id, old_population,
       population AS new_population
FROM edits JOIN imported USING (feature_kind, osm_id)
WHERE number IS NULL OR number <> old_population AND greatest(number, old_population) >= 2 * least(number, old_population)
