-- Rows, day partitions and ambiguous keys of a full load of each table.
WITH t AS (
  SELECT 'riders' AS table_name, cust_id AS k, created_at, count(*) OVER (PARTITION BY cust_id) AS v FROM (SELECT DISTINCT * FROM riders)
  UNION ALL SELECT 'drivers', driver_id, created_at, count(*) OVER (PARTITION BY driver_id) FROM (SELECT DISTINCT * FROM drivers)
  UNION ALL SELECT 'vehicles', vehicle_id, created_at, count(*) OVER (PARTITION BY vehicle_id) FROM (SELECT DISTINCT * FROM vehicles)
  UNION ALL SELECT 'rides', ride_id, created_at, count(*) OVER (PARTITION BY ride_id) FROM (SELECT DISTINCT * FROM rides))
SELECT table_name, count(*) FILTER (WHERE v = 1) AS rows,
       count(DISTINCT CAST(created_at AS DATE)) FILTER (WHERE v = 1) AS partitions,
       count(DISTINCT k) FILTER (WHERE v > 1) AS keys_quarantined
FROM t GROUP BY table_name
