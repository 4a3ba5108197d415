-- Wide ride fact: each resolved ride with its customer, driver and vehicle attributes.
WITH rd AS (SELECT DISTINCT * FROM rides),
rk AS (SELECT ride_id FROM rd GROUP BY ride_id HAVING count(*) = 1),
sr AS (SELECT rd.* FROM rd JOIN rk USING (ride_id)),
cd AS (SELECT DISTINCT * FROM riders),
ck AS (SELECT cust_id FROM cd GROUP BY cust_id HAVING count(*) = 1),
dc AS (SELECT cust_id, name, regexp_replace(phone_number, '[ \t\n\f\r()\-]', '', 'g') AS phone_number, email, created_at
       FROM cd JOIN ck USING (cust_id)),
dd AS (SELECT DISTINCT * FROM drivers),
dk AS (SELECT driver_id FROM dd GROUP BY driver_id HAVING count(*) = 1),
sd AS (SELECT driver_id, name, email, regexp_replace(phone_number, '[ \t\n\f\r()\-]', '', 'g') AS phone_number, created_at
       FROM dd JOIN dk USING (driver_id)),
vd AS (SELECT DISTINCT * FROM vehicles),
vk AS (SELECT vehicle_id FROM vd GROUP BY vehicle_id HAVING count(*) = 1),
sv AS (SELECT vd.* FROM vd JOIN vk USING (vehicle_id)),
ddim AS (SELECT sd.driver_id, sv.vehicle_id, sd.name AS driver_name, sd.phone_number, sd.email,
       sv.vehicle_type, sv.brand AS vehicle_brand, sv.year AS vehicle_production_year, sv.license_plate, sd.created_at
       FROM sd LEFT JOIN sv ON sd.driver_id = sv.driver_id),
fact AS (
SELECT sr.ride_id, sr.start_time AS ride_start_time, sr.end_time AS ride_end_time, sr.distance_km, sr.fare, sr.ride_status,
       dc.cust_id, dc.name AS cust_name, dc.phone_number AS cust_phone_number, dc.email AS cust_email,
       ddim.driver_id, ddim.driver_name, ddim.phone_number AS driver_phone_number, ddim.email AS driver_email,
       ddim.vehicle_id, ddim.vehicle_type, ddim.vehicle_brand, ddim.vehicle_production_year, ddim.license_plate,
       sr.created_at
FROM sr LEFT JOIN dc ON sr.cust_id = dc.cust_id LEFT JOIN ddim ON sr.driver_id = ddim.driver_id)
SELECT * FROM fact
