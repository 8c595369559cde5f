-- The tiles of zoom 11 that the tag edits touch.
WITH boxes AS (SELECT *, 11 AS z FROM $feature_boxes)
SELECT x, y, count(DISTINCT (kind, e.osm_id, version)) AS n_edits, max(edited_at) AS last_edited_at
FROM tag_edits e JOIN $box_tiles t ON kind = feature_kind AND t.osm_id = e.osm_id
GROUP BY x, y
