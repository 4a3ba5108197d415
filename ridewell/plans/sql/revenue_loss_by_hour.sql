-- Distance, fare and unpaid distance per hour of day.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
SELECT CAST(hour(created_at) AS INTEGER) AS hour, count(*) AS rides, CAST(sum(distance_km) AS DECIMAL(15,2)) AS total_distance_km,
       CAST(sum(fare) AS DECIMAL(20,2)) AS total_fare, CAST(sum(distance_km) - sum(fare) AS DECIMAL(21,2)) AS rev_opportunity_loss
FROM rr GROUP BY 1
