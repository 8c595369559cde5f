-- The density table after the edits made before each of the including statement's "moments".
WITH edits AS (
    SELECT * FROM tag_edits JOIN moments ON edited_at < moment
    QUALIFY row_number() OVER (PARTITION BY moment, feature_kind, osm_id ORDER BY version DESC) = 1
), imported AS (
    SELECT 'polygon' AS feature_kind, * EXCLUDE (way) FROM map_polygons, moments
    UNION ALL BY NAME
    SELECT 'point' AS feature_kind, * EXCLUDE (way) FROM map_points, moments
), features AS (
    SELECT * FROM imported ANTI JOIN edits USING (moment, feature_kind, osm_id)
    UNION ALL BY NAME
    SELECT polygon_id, way_area, edits.* FROM imported JOIN edits USING (moment, feature_kind, osm_id) WHERE action = 'modify'
), polygons AS (
    SELECT * FROM features WHERE feature_kind = 'polygon'
), points AS (
    SELECT * EXCLUDE (polygon_id) FROM features WHERE feature_kind = 'point'
)
SELECT * FROM $dated_density
