-- Customer dimension: the staged customers, one current row each.
WITH d AS (SELECT DISTINCT * FROM riders),
k AS (SELECT cust_id FROM d GROUP BY cust_id HAVING count(*) = 1)
SELECT cust_id, name, regexp_replace(phone_number, '[ \t\n\f\r()\-]', '', 'g') AS phone_number, email, created_at
FROM d JOIN k USING (cust_id)
