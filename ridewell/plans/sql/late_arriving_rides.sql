-- Rides whose smallest created_at is at or before the newest created_at of any ride with a smaller id.
WITH p AS (SELECT ride_id, min(created_at) AS created_at FROM rides GROUP BY ride_id),
m AS (SELECT ride_id, created_at, max(created_at) OVER (ORDER BY ride_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM p)
SELECT ride_id, created_at, mark, CAST(date_sub('second', created_at, mark) AS BIGINT) AS lag_seconds
FROM m WHERE mark IS NOT NULL AND created_at <= mark
