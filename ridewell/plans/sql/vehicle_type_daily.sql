-- Rides and fare per day and the cleaned type of each driver's newest vehicle.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
, nv AS (SELECT driver_id, arg_max(vehicle_type, vehicle_id) AS t FROM vehicles GROUP BY driver_id),
ty AS (SELECT driver_id, CASE lower(trim(t, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) WHEN 'car' THEN 'Car' WHEN 'motorcycle' THEN 'Motorcycle' ELSE 'unknown' END AS vt FROM nv)
SELECT CAST(created_at AS DATE) AS ride_date, coalesce(vt, 'none') AS vehicle_type, count(*) AS rides,
       count(*) FILTER (WHERE st = 'completed') AS completed, CAST(sum(fare) AS DECIMAL(20,2)) AS total_fare
FROM rr LEFT JOIN ty USING (driver_id) GROUP BY 1, 2
