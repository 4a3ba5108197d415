-- Resolved vehicles, values unchanged.
WITH d AS (SELECT DISTINCT * FROM vehicles),
k AS (SELECT vehicle_id FROM d GROUP BY vehicle_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (vehicle_id)
