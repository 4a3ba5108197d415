-- Customers whose newest ride before 2024-06-29 is more than 30 days older.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
, per AS (SELECT cust_id, max(created_at) AS last_ride, count(*) AS rides FROM rr
          WHERE created_at < TIMESTAMP '2024-06-29 00:00:00' GROUP BY cust_id)
SELECT cust_id, last_ride, CAST(date_sub('day', last_ride, TIMESTAMP '2024-06-29 00:00:00') AS INTEGER) AS days_since, rides
FROM per WHERE last_ride < TIMESTAMP '2024-05-30 00:00:00'
