-- Resolved rides, values unchanged.
WITH d AS (SELECT DISTINCT * FROM rides),
k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (ride_id)
