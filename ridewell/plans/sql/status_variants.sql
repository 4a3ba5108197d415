-- Stored spellings of ride_status with their canonical status and raw row counts.
SELECT ride_status,
       CASE lower(trim(ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' END AS canonical,
       count(*) AS rows
FROM rides GROUP BY ride_status
