-- Drivers created before 2024-06-29 with no completed ride in the 30 days before it.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
, pool AS (SELECT DISTINCT driver_id FROM drivers WHERE created_at < TIMESTAMP '2024-06-29 00:00:00'),
done AS (SELECT driver_id, created_at FROM rr WHERE st = 'completed' AND created_at < TIMESTAMP '2024-06-29 00:00:00'),
last AS (SELECT driver_id, max(created_at) AS last_completed FROM done GROUP BY driver_id)
SELECT p.driver_id, l.last_completed FROM pool p LEFT JOIN last l USING (driver_id)
WHERE NOT EXISTS (SELECT 1 FROM done x WHERE x.driver_id = p.driver_id AND x.created_at >= TIMESTAMP '2024-05-30 00:00:00')
