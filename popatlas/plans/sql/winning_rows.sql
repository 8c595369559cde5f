-- Each element's row of the highest version, stored or from the feed; a stored row has no action.
SELECT *, bool_or(action IS NULL) OVER (PARTITION BY element_type, id) AS was_stored
FROM (FROM $current_elements UNION ALL BY NAME FROM osm_changes)
QUALIFY row_number() OVER (PARTITION BY element_type, id ORDER BY version DESC, action NULLS FIRST) = 1
