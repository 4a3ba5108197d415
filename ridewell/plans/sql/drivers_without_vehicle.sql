-- Drivers with no vehicle and the distinct rides that carry their id.
SELECT d.driver_id, (SELECT count(DISTINCT ride_id) FROM rides r WHERE r.driver_id = d.driver_id) AS rides
FROM (SELECT DISTINCT driver_id FROM drivers) d
WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.driver_id = d.driver_id)
