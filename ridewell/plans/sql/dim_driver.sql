-- Each staged driver with each of its staged vehicles; drivers without a vehicle once.
WITH dd AS (SELECT DISTINCT * FROM drivers),
dk AS (SELECT driver_id FROM dd GROUP BY driver_id HAVING count(*) = 1),
sd AS (SELECT driver_id, name, email, regexp_replace(phone_number, '[ \t\n\f\r()\-]', '', 'g') AS phone_number, created_at
       FROM dd JOIN dk USING (driver_id)),
vd AS (SELECT DISTINCT * FROM vehicles),
vk AS (SELECT vehicle_id FROM vd GROUP BY vehicle_id HAVING count(*) = 1),
sv AS (SELECT vd.* FROM vd JOIN vk USING (vehicle_id))
SELECT sd.driver_id, sv.vehicle_id, sd.name AS driver_name, sd.phone_number, sd.email,
       sv.vehicle_type, sv.brand AS vehicle_brand, sv.year AS vehicle_production_year, sv.license_plate,
       sd.created_at
FROM sd LEFT JOIN sv ON sd.driver_id = sv.driver_id
