-- UTC instant, local text and UTC date of each distinct ride row's UTC+7 created_at.
SELECT ride_id, created_at - INTERVAL 7 HOUR AS created_utc, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_local_text,
       CAST(created_at - INTERVAL 7 HOUR AS DATE) AS utc_date
FROM (SELECT DISTINCT * FROM rides)
