-- Valid map requests by day and metatile.
WITH boxes AS (FROM $viewport_windows)
SELECT make_timestamp(epoch_us(requested_at))::DATE AS request_day, z, x // 2 AS meta_x, y // 2 AS meta_y,
       count(DISTINCT viewport_id) AS n_requests
FROM $box_tiles GROUP BY ALL
