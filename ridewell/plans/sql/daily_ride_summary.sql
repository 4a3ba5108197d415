-- Per day of created_at over resolved rides: counts by status, sums, loss and cancel rate.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
SELECT CAST(created_at AS DATE) AS ride_date, count(*) AS rides,
       count(*) FILTER (WHERE st = 'completed') AS completed,
       count(*) FILTER (WHERE st = 'cancelled') AS cancelled,
       CAST(sum(fare) AS DECIMAL(20,2)) AS total_fare, CAST(sum(distance_km) AS DECIMAL(15,2)) AS total_distance_km,
       CAST(sum(distance_km) - sum(fare) AS DECIMAL(21,2)) AS rev_opportunity_loss,
       count(*) FILTER (WHERE st = 'cancelled') / count(*) AS cancel_rate
FROM rr GROUP BY 1
