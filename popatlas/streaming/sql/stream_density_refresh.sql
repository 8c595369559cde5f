-- The density table after all tag edits.
WITH moments AS (SELECT 'infinity'::TIMESTAMPTZ AS moment)
SELECT * EXCLUDE (moment, admin_level) FROM $edited_density
