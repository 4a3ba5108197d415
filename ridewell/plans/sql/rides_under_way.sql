-- Completed rides under way in each clock hour: most at one instant, the first such instant, and their time over the hour.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id)),
p AS (SELECT h AS hour_start, greatest(start_time, h) AS a, least(end_time, h + INTERVAL 1 HOUR) AS b
      FROM (SELECT start_time, end_time, unnest(generate_series(date_trunc('hour', start_time), end_time - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
            FROM rr WHERE st = 'completed' AND start_time < end_time)),
c AS (SELECT x.hour_start, x.a, count(*) AS n FROM (SELECT DISTINCT hour_start, a FROM p) x JOIN p y ON x.hour_start = y.hour_start AND y.a <= x.a AND x.a < y.b GROUP BY 1, 2),
m AS (SELECT hour_start, max(n) AS peak_rides, arg_min(a, (-n, a)) AS peak_at FROM c GROUP BY 1)
SELECT hour_start, peak_rides, peak_at, t.average_rides
FROM m JOIN (SELECT hour_start, sum(date_diff('microsecond', a, b)) / 3.6e9 AS average_rides FROM p GROUP BY 1) t USING (hour_start)
