-- Plates, ignoring case and white space, carried by two or more vehicles.
SELECT upper(regexp_replace(license_plate, '\s', '', 'g')) AS plate, count(DISTINCT vehicle_id) AS vehicles,
       list_sort(list(DISTINCT vehicle_id)) AS vehicle_ids
FROM vehicles WHERE license_plate IS NOT NULL GROUP BY 1 HAVING count(DISTINCT vehicle_id) >= 2
