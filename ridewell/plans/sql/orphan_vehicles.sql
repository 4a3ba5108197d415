-- Vehicles whose driver is missing, or recorded before their driver's earliest row.
WITH f AS (SELECT driver_id, min(created_at) AS first_at FROM drivers GROUP BY driver_id),
v AS (SELECT DISTINCT vehicle_id, driver_id, created_at FROM vehicles)
SELECT v.vehicle_id, v.driver_id, CASE WHEN f.driver_id IS NULL THEN 'no_driver' ELSE 'before_driver' END AS problem
FROM v LEFT JOIN f USING (driver_id) WHERE f.driver_id IS NULL OR v.created_at < f.first_at
