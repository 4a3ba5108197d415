-- Newest created_at of each operational table.
SELECT 'riders' AS table_name, max(created_at) AS mark FROM riders
UNION ALL SELECT 'drivers', max(created_at) FROM drivers
UNION ALL SELECT 'vehicles', max(created_at) FROM vehicles
UNION ALL SELECT 'rides', max(created_at) FROM rides
