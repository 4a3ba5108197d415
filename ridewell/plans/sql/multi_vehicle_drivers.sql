-- Drivers with two or more vehicles and their ride fan-out in the fact and loyalty mart.
WITH k AS (SELECT driver_id, count(DISTINCT vehicle_id) AS vehicles FROM vehicles
           WHERE driver_id IN (SELECT driver_id FROM drivers) GROUP BY driver_id HAVING count(DISTINCT vehicle_id) >= 2),
r AS (SELECT driver_id, count(DISTINCT ride_id) AS rides FROM rides GROUP BY driver_id)
SELECT driver_id, vehicles, coalesce(rides, 0) AS rides, coalesce(rides, 0) * vehicles AS fact_rows,
       coalesce(rides, 0) * vehicles * vehicles AS loyalty_rows
FROM k LEFT JOIN r USING (driver_id)
