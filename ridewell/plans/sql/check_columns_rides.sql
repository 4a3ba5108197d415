-- Rides and vehicles breaking NOT NULL, length or declared precision, per key and rule.
WITH v AS (
  SELECT 'rides' AS table_name, ride_id AS row_key, 'required_null' AS rule FROM rides
    WHERE cust_id IS NULL OR driver_id IS NULL OR start_time IS NULL OR end_time IS NULL OR ride_status IS NULL OR created_at IS NULL
  UNION ALL SELECT 'rides', ride_id, 'status_too_long' FROM rides WHERE length(ride_status) > 20
  UNION ALL SELECT 'rides', ride_id, 'distance_overflow' FROM rides WHERE abs(distance_km) >= 1000
  UNION ALL SELECT 'rides', ride_id, 'fare_overflow' FROM rides WHERE fare >= 100000000
  UNION ALL SELECT 'vehicles', vehicle_id, 'required_null' FROM vehicles WHERE driver_id IS NULL OR license_plate IS NULL OR created_at IS NULL
  UNION ALL SELECT 'vehicles', vehicle_id, 'type_too_long' FROM vehicles WHERE length(vehicle_type) > 255)
SELECT table_name, row_key, rule, count(*) AS rows FROM v GROUP BY ALL
