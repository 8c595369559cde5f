-- Each valid map request once, with its window.
SELECT DISTINCT viewport_id, requested_at, zoom AS z, scale, 2 * 20037508.34e0 / (256 * 2 ** zoom) AS r,
       6378137 * radians(lon) - r * width * scale / 2 AS xmin,
       6378137 * asinh(tan(radians(lat))) - r * height * scale / 2 AS ymin,
       xmin + r * width * scale AS xmax, ymin + r * height * scale AS ymax
FROM viewports
WHERE abs(lon) <= 180 AND abs(lat) <= 85.05112877980659 AND zoom BETWEEN 0 AND 22 AND width > 0 AND height > 0 AND scale > 0
