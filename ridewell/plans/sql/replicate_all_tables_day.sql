-- Per table: resolved rows of 2024-04-15 merged into the resolved rows created before it.
WITH raw AS (
  SELECT 'riders' AS table_name, cust_id AS k, created_at, md5(CAST(r AS VARCHAR)) AS h FROM riders r
  UNION ALL SELECT 'drivers', driver_id, created_at, md5(CAST(r AS VARCHAR)) FROM drivers r
  UNION ALL SELECT 'vehicles', vehicle_id, created_at, md5(CAST(r AS VARCHAR)) FROM vehicles r
  UNION ALL SELECT 'rides', ride_id, created_at, md5(CAST(r AS VARCHAR)) FROM rides r),
day AS (SELECT * FROM raw WHERE created_at >= TIMESTAMP '2024-04-15 00:00:00' AND created_at < TIMESTAMP '2024-04-16 00:00:00'),
before AS (SELECT * FROM raw WHERE created_at < TIMESTAMP '2024-04-15 00:00:00'),
dk AS (SELECT table_name, k, count(DISTINCT h) AS versions, count(*) AS n FROM day GROUP BY ALL),
bk AS (SELECT table_name, k FROM before GROUP BY ALL HAVING count(DISTINCT h) = 1)
SELECT t.table_name,
       count(*) FILTER (WHERE dk.versions = 1) AS batch_rows,
       count(*) FILTER (WHERE dk.versions = 1 AND bk.k IS NULL) AS inserted,
       count(*) FILTER (WHERE dk.versions = 1 AND bk.k IS NOT NULL) AS updated,
       coalesce(sum(dk.n) FILTER (WHERE dk.versions > 1), 0) AS quarantined
FROM (VALUES ('riders'), ('drivers'), ('vehicles'), ('rides')) t(table_name)
LEFT JOIN dk ON dk.table_name = t.table_name
LEFT JOIN bk ON bk.table_name = dk.table_name AND bk.k = dk.k
GROUP BY t.table_name
