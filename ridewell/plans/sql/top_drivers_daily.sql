-- Top three drivers per day by completed fare, ties to the smaller id.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
, e AS (SELECT CAST(created_at AS DATE) AS ride_date, driver_id, CAST(sum(fare) AS DECIMAL(20,2)) AS earned
        FROM rr WHERE st = 'completed' AND fare IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY ride_date ORDER BY earned DESC, driver_id) AS INTEGER) AS rank FROM e)
SELECT ride_date, rank, driver_id, earned FROM r WHERE rank <= 3
