-- Rides and cancellations per day and hour of created_at.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
SELECT CAST(created_at AS DATE) AS ride_date, CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS rides,
       count(*) FILTER (WHERE st = 'cancelled') AS cancelled
FROM rr GROUP BY 1, 2
