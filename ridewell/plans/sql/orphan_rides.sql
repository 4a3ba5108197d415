-- Ride ids with a row whose customer or driver is missing.
SELECT ride_id, bool_or(cust_id NOT IN (SELECT cust_id FROM riders WHERE cust_id IS NOT NULL)) AS missing_customer,
       bool_or(driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)) AS missing_driver
FROM rides GROUP BY ride_id
HAVING bool_or(cust_id NOT IN (SELECT cust_id FROM riders WHERE cust_id IS NOT NULL)) OR bool_or(driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL))
