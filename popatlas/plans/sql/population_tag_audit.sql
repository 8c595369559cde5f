-- Population tags that cannot be used.
SELECT feature_kind, osm_id, population,
       CASE WHEN regexp_full_match(population, '[0-9]+') THEN 'overflow'
            WHEN trim(population, e' \t\r\n') = '' THEN 'blank'
            WHEN regexp_full_match(trim(population, e' \t\r\n'), '[0-9]+') THEN 'padded'
            WHEN regexp_full_match(population, '[+-][0-9]+') THEN 'signed'
            WHEN regexp_full_match(population, '[0-9]{1,3}([,. ][0-9]{3})+') THEN 'grouped'
            ELSE 'other' END AS problem,
       CASE WHEN problem IN ('padded', 'grouped', 'signed') AND population[1] <> '-'
            THEN try_cast(regexp_replace(population, '[^0-9]', '', 'g') AS INT) END AS suggestion
FROM (SELECT 'point' AS feature_kind, osm_id, population FROM map_points
      UNION SELECT 'polygon', osm_id, population FROM map_polygons)
WHERE NOT regexp_full_match(population, '[0-9]+') OR population IS NOT NULL AND try_cast(population AS INT) IS NULL
