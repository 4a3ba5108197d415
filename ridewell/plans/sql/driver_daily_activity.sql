-- Per driver and day: rides, completed, minutes and fare of completed rides.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
SELECT driver_id, CAST(created_at AS DATE) AS ride_date, count(*) AS rides,
       count(*) FILTER (WHERE st = 'completed') AS completed,
       CAST(coalesce(sum(date_sub('minute', start_time, end_time)) FILTER (WHERE st = 'completed'), 0) AS BIGINT) AS minutes,
       CAST(sum(fare) FILTER (WHERE st = 'completed') AS DECIMAL(20,2)) AS fare
FROM rr GROUP BY 1, 2
