-- Per resolved customer: first and last ride, counts, spend, active days.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
, cd AS (SELECT DISTINCT * FROM riders), ck AS (SELECT cust_id FROM cd GROUP BY cust_id HAVING count(*) = 1),
per AS (SELECT cust_id, min(created_at) AS first_ride, max(created_at) AS last_ride, count(*) AS rides,
        count(*) FILTER (WHERE st = 'completed') AS completed, CAST(sum(fare) AS DECIMAL(20,2)) AS total_fare,
        count(DISTINCT CAST(created_at AS DATE)) AS active_days FROM rr GROUP BY cust_id)
SELECT ck.cust_id, first_ride, last_ride, coalesce(rides, 0) AS rides, coalesce(completed, 0) AS completed, total_fare,
       coalesce(active_days, 0) AS active_days
FROM ck LEFT JOIN per USING (cust_id)
