-- Per customer with two or more rides: whole-minute gaps between consecutive rides.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
, g AS (SELECT cust_id, date_sub('minute', lag(created_at) OVER (PARTITION BY cust_id ORDER BY created_at, ride_id), created_at) AS gap FROM rr)
SELECT cust_id, count(gap) AS gaps, min(gap) AS min_gap_min, max(gap) AS max_gap_min, avg(gap) AS avg_gap_min
FROM g WHERE gap IS NOT NULL GROUP BY cust_id
