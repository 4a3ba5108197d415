-- Whole minutes from start to end of each distinct ride row, truncated toward zero.
SELECT ride_id, start_time, end_time, date_sub('minute', start_time, end_time) AS minutes FROM (SELECT DISTINCT * FROM rides)
