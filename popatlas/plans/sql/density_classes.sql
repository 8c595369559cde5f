-- The 14 colour classes.
WITH classes AS (
    SELECT unnest(range(14))::INT AS class_id,
           unnest(['ff', 'dd', 'cc', 'bb', 'aa', '99', '88', '77', '66', '55', '44', '33', '22', '11']) AS green,
           unnest([NULL, 10, 20, 40, 80, 160, 320, 640, 1200, 2400, 4800, 9600, 19200, 38400]) AS lo
)
SELECT class_id, '#00' || green || '00' AS fill, lo, lead(lo) OVER (ORDER BY class_id) AS hi FROM classes
