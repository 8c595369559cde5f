-- The rows of the density table that the tag edits change.
WITH moments AS (
    SELECT unnest(['-infinity', 'infinity'])::TIMESTAMPTZ AS moment
), states AS (
    SELECT *, count(*) OVER same_row AS n_states, count(DISTINCT (name, flags)) OVER same_row AS n_looks
    FROM $edited_density WINDOW same_row AS (PARTITION BY polygon_id, population)
)
SELECT polygon_id, population,
       CASE WHEN n_states = 2 THEN 'update' WHEN moment = 'infinity' THEN 'insert' ELSE 'delete' END AS change,
       osm_id, name, population_per_km2, flags
FROM states WHERE n_states = 1 OR n_looks = 2 AND moment = 'infinity'
