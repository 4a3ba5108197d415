-- Resolved rides repriced at 1.00 per km: zero when cancelled, distance rounded to cents when completed.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1),
s AS (SELECT d.*, CASE lower(trim(ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' END AS status FROM d JOIN k USING (ride_id)),
n AS (SELECT *, CASE status WHEN 'Cancelled' THEN CAST(0 AS DECIMAL(10,2)) WHEN 'Completed' THEN CAST(round(distance_km * 1.00, 2) AS DECIMAL(10,2)) END AS new_fare FROM s)
SELECT ride_id, status, new_fare, CASE WHEN status = 'Cancelled' THEN end_time ELSE start_time END AS new_start,
       new_fare IS DISTINCT FROM fare AS changed FROM n
