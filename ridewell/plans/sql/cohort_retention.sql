-- Monthly signup cohorts of resolved customers and distinct riders per month offset.
WITH d AS (SELECT DISTINCT * FROM rides), k AS (SELECT ride_id FROM d GROUP BY ride_id HAVING count(*) = 1), rr AS (SELECT d.*, lower(trim(d.ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st FROM d JOIN k USING (ride_id))
, cd AS (SELECT DISTINCT * FROM riders), ck AS (SELECT cust_id FROM cd GROUP BY cust_id HAVING count(*) = 1),
cu AS (SELECT cd.cust_id, CAST(date_trunc('month', cd.created_at) AS DATE) AS cohort FROM cd JOIN ck USING (cust_id)),
sz AS (SELECT cohort, count(*) AS cohort_size FROM cu GROUP BY cohort),
act AS (SELECT cohort, CAST((year(rr.created_at) * 12 + month(rr.created_at)) - (year(cohort) * 12 + month(cohort)) AS INTEGER) AS month_offset,
        count(DISTINCT rr.cust_id) AS active FROM rr JOIN cu USING (cust_id) GROUP BY 1, 2)
SELECT cohort, month_offset, cohort_size, active, active / cohort_size AS retention FROM act JOIN sz USING (cohort)
