-- The elements that survive the change feed.
SELECT element_type, id, version,
       CASE WHEN action IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END AS outcome,
       lon, lat, if(element_type = 'way', coalesce(refs, []), NULL) AS refs,
       if(element_type = 'relation', coalesce([m.type || ':' || m.ref || ':' || m.role FOR m IN members], []), NULL) AS members,
       coalesce(list_sort([t.key || '=' || t.value FOR t IN map_entries(tags)]), []) AS tags
FROM $winning_rows WHERE action IS DISTINCT FROM 'delete'
