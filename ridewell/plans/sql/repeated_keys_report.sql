-- Keys in two or more raw rows of each table: copies, distinct versions, conflict.
WITH c AS (
  SELECT 'riders' AS table_name, cust_id AS row_key, count(*) AS copies, (SELECT count(*) FROM (SELECT DISTINCT * FROM riders x WHERE x.cust_id = r.cust_id)) AS versions FROM riders r GROUP BY cust_id
  UNION ALL SELECT 'drivers', driver_id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers x WHERE x.driver_id = r.driver_id)) FROM drivers r GROUP BY driver_id
  UNION ALL SELECT 'vehicles', vehicle_id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM vehicles x WHERE x.vehicle_id = r.vehicle_id)) FROM vehicles r GROUP BY vehicle_id
  UNION ALL SELECT 'rides', ride_id, count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM rides x WHERE x.ride_id = r.ride_id)) FROM rides r GROUP BY ride_id)
SELECT table_name, row_key, copies, versions, versions > 1 AS conflict FROM c WHERE copies >= 2
