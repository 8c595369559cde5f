-- The ways and relations that the change feed makes stale.
WITH elements AS (
    SELECT *, CASE WHEN action = 'delete' THEN 'deleted' WHEN action IS NOT NULL THEN 'edited' END AS own_cause
    FROM $winning_rows
), ways AS (
    SELECT element_type, id, coalesce(own_cause, 'node') AS cause FROM elements
    WHERE element_type = 'way' AND (own_cause IS NOT NULL OR list_has_any(
        refs, (SELECT list(id) FROM elements WHERE element_type = 'node' AND own_cause IS NOT NULL)))
)
SELECT * FROM ways
UNION ALL
SELECT element_type, id, coalesce(own_cause, 'way') FROM elements
WHERE element_type = 'relation' AND (own_cause IS NOT NULL OR list_has_any(
    [m.ref FOR m IN members IF m.type = 'way'], (SELECT list(id) FROM ways)))
