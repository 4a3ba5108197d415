-- The hundred customers with most resolved rides, ties to the smaller id.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
, c AS (SELECT cust_id, count(*) AS rides FROM rr GROUP BY cust_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY rides DESC, cust_id) AS INTEGER) AS rank, cust_id, rides FROM c)
SELECT * FROM r WHERE rank <= 100
