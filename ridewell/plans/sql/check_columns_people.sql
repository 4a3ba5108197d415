-- Customer and driver rows breaking NOT NULL or length constraints, per key and rule.
WITH p AS (
  SELECT 'riders' AS table_name, cust_id AS row_key, name, phone_number, email, created_at FROM riders
  UNION ALL SELECT 'drivers', driver_id, name, phone_number, email, created_at FROM drivers),
v AS (
  SELECT table_name, row_key, 'phone_null' AS rule FROM p WHERE phone_number IS NULL
  UNION ALL SELECT table_name, row_key, 'created_null' FROM p WHERE created_at IS NULL
  UNION ALL SELECT table_name, row_key, 'name_too_long' FROM p WHERE length(name) > 255
  UNION ALL SELECT table_name, row_key, 'phone_too_long' FROM p WHERE length(phone_number) > 20
  UNION ALL SELECT table_name, row_key, 'email_too_long' FROM p WHERE length(email) > 50)
SELECT table_name, row_key, rule, count(*) AS rows FROM v GROUP BY ALL
