-- Completed rides per driver cut into shifts where a ride starts over an hour after the latest earlier end.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
, c AS (SELECT driver_id, ride_id, start_time, end_time FROM rr WHERE st = 'completed'),
m AS (SELECT *, max(end_time) OVER (PARTITION BY driver_id ORDER BY start_time, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM c),
o AS (SELECT *, CASE WHEN prev_end IS NULL OR start_time > prev_end + INTERVAL 60 MINUTE THEN 1 ELSE 0 END AS opens FROM m),
n AS (SELECT *, sum(opens) OVER (PARTITION BY driver_id ORDER BY start_time, ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift FROM o)
SELECT driver_id, min(start_time) AS shift_start, max(end_time) AS shift_end, count(*) AS rides,
       CAST(sum(date_sub('minute', start_time, end_time)) AS BIGINT) AS busy_minutes
FROM n GROUP BY driver_id, shift
