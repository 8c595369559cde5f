-- Pairs of settlements of one name within 5 km.
SELECT a.point_id AS point_a, b.point_id AS point_b, name, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance_m,
       a.number = b.number AS agree
FROM $settlements a JOIN $settlements b USING (name)
WHERE point_a < point_b AND distance_m <= 5000
