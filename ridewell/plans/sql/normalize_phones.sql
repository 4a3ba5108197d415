-- Each distinct stored phone of riders and drivers with spacing and punctuation removed.
WITH p AS (SELECT DISTINCT 'riders' AS table_name, cust_id AS row_key, phone_number AS raw FROM riders
           UNION SELECT DISTINCT 'drivers', driver_id, phone_number FROM drivers)
SELECT table_name, row_key, raw, regexp_replace(raw, '[ \t\n\f\r()\-]', '', 'g') AS phone FROM p
