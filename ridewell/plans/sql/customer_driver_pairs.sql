-- Customer and driver pairs with three or more resolved rides.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
SELECT cust_id, driver_id, count(*) AS rides, count(*) FILTER (WHERE st = 'completed') AS completed,
       min(created_at) AS first_ride, max(created_at) AS last_ride
FROM rr GROUP BY 1, 2 HAVING count(*) >= 3
