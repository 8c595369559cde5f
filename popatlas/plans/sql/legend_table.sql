-- Every class with its caption and its share of the data.
WITH entries AS (
    SELECT *, coalesce('[' || lo || '-' || hi || '[', '<' || hi, '≥ ' || lo) AS caption FROM $density_classes
    UNION ALL SELECT NULL, '#ff8c00', NULL, NULL, 'No population tag in OpenStreetMap found'
)
SELECT entries.class_id, fill, lo::DOUBLE AS lo, hi::DOUBLE AS hi, caption,
       count(osm_id) AS n_rows, count(DISTINCT osm_id) AS n_boundaries
FROM entries LEFT JOIN $coloured_density USING (fill)
GROUP BY ALL
