-- Landing table after replicating 2024-04-15 of drivers into an empty target: resolved day rows plus their date.
WITH d AS (SELECT DISTINCT * FROM drivers WHERE created_at >= TIMESTAMP '2024-04-15 00:00:00' AND created_at < TIMESTAMP '2024-04-16 00:00:00'),
k AS (SELECT driver_id FROM d GROUP BY driver_id HAVING count(*) = 1)
SELECT d.*, CAST(d.created_at AS DATE) AS created_date FROM d JOIN k USING (driver_id)
