-- The density table with each row's class and fill.
SELECT d.*, class_id, coalesce(fill, '#ff8c00') AS fill
FROM $density_table d
LEFT JOIN $density_classes ON population_per_km2 >= coalesce(lo, 0) AND (hi IS NULL OR population_per_km2 < hi)
