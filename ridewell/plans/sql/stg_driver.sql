-- Resolved drivers with phones stripped of spacing and punctuation; email precedes phone.
WITH d AS (SELECT DISTINCT * FROM drivers),
k AS (SELECT driver_id FROM d GROUP BY driver_id HAVING count(*) = 1)
SELECT driver_id, name, email, regexp_replace(phone_number, '[ \t\n\f\r()\-]', '', 'g') AS phone_number, created_at
FROM d JOIN k USING (driver_id)
