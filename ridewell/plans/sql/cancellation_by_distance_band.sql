-- Cancellation rate per distance band.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
, b AS (SELECT CASE WHEN distance_km IS NULL THEN 'unknown' WHEN distance_km < 2 THEN '0-2' WHEN distance_km < 4 THEN '2-4'
             WHEN distance_km < 6 THEN '4-6' WHEN distance_km < 8 THEN '6-8' WHEN distance_km < 10 THEN '8-10' ELSE '10+' END AS band, st FROM rr)
SELECT band, count(*) AS rides, count(*) FILTER (WHERE st = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE st = 'cancelled') / count(*) AS cancel_rate FROM b GROUP BY band
