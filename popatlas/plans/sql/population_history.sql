-- Runs of equal population among each feature's edits.
WITH edits AS (
    SELECT DISTINCT feature_kind, osm_id, version, edited_at,
           if(action = 'modify' AND regexp_full_match(population, '[0-9]+'), try_cast(population AS INT), NULL) AS number
    FROM tag_edits
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY feature_kind, osm_id ORDER BY version)
            - row_number() OVER (PARTITION BY feature_kind, osm_id, number ORDER BY version) AS run
    FROM edits
)
SELECT feature_kind, osm_id, min(version) AS first_version, number AS population, count(*) AS n_edits,
       arg_min(edited_at, version) AS valid_from,
       lead(valid_from) OVER (PARTITION BY feature_kind, osm_id ORDER BY first_version) AS valid_to
FROM runs GROUP BY feature_kind, osm_id, number, run
