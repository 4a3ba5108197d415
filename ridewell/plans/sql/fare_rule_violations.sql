-- Distinct ride rows whose fare breaks the rule: distance when completed, zero when cancelled.
WITH d AS (SELECT DISTINCT * FROM rides),
s AS (SELECT *, CASE lower(trim(ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) WHEN 'completed' THEN 'Completed' WHEN 'cancelled' THEN 'Cancelled' END AS st FROM d),
e AS (SELECT *, CASE st WHEN 'Completed' THEN CAST(distance_km AS DECIMAL(10,2)) WHEN 'Cancelled' THEN CAST(0 AS DECIMAL(10,2)) END AS expected_fare FROM s),
i AS (SELECT *, CASE WHEN fare IS NULL THEN 'fare_null' WHEN st = 'Completed' AND distance_km IS NULL THEN 'distance_null'
                     WHEN st IS NULL THEN 'status_unknown' WHEN fare <> expected_fare THEN 'mismatch' END AS issue FROM e)
SELECT ride_id, ride_status, distance_km, fare, expected_fare, issue FROM i WHERE issue IS NOT NULL
