-- Distinct ride rows failing a timing rule, one row per failed check, with the length in minutes.
WITH d AS (SELECT DISTINCT * FROM rides),
s AS (SELECT *, lower(trim(ride_status, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS st, (epoch_us(end_time) - epoch_us(start_time)) / 60000000.0 AS minutes FROM d),
c AS (
  SELECT ride_id, 'start_after_end' AS check_name, minutes FROM s WHERE start_time > end_time
  UNION ALL SELECT ride_id, 'end_not_created', minutes FROM s WHERE end_time <> created_at
  UNION ALL SELECT ride_id, 'cancelled_with_duration', minutes FROM s WHERE st = 'cancelled' AND start_time <> end_time
  UNION ALL SELECT ride_id, 'too_long', minutes FROM s WHERE st = 'completed' AND minutes > 180)
SELECT ride_id, check_name, CAST(minutes AS DOUBLE) AS minutes FROM c
