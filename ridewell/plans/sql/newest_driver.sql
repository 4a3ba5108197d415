-- The greatest driver id, no row when there is none.
SELECT max(driver_id) AS driver_id FROM drivers HAVING max(driver_id) IS NOT NULL
