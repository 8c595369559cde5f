-- The features whose box meets the default window.
SELECT * FROM $feature_boxes
WHERE xmax >= 1168854.65 AND xmin <= 1719201.26 AND ymax >= 6674532.80 AND ymin <= 7408328.27
