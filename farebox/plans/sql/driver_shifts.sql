WITH starts AS (
  SELECT DISTINCT driver_id, pickup_ts AS shift_start FROM log_trips a
  WHERE driver_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM log_trips b WHERE b.driver_id = a.driver_id
      AND b.pickup_ts < a.pickup_ts AND b.dropoff_ts + INTERVAL 4 HOUR >= a.pickup_ts)
), members AS (
  SELECT t.*, s.shift_start FROM log_trips t ASOF JOIN starts s
    ON t.driver_id = s.driver_id AND t.pickup_ts >= s.shift_start
), moments AS (
  SELECT driver_id, shift_start, pickup_ts AS moment, 1 AS change FROM members
  UNION ALL SELECT driver_id, shift_start, dropoff_ts, -1 FROM members
), steps AS (
  SELECT driver_id, shift_start, moment, sum(sum(change)) OVER (PARTITION BY driver_id, shift_start ORDER BY moment) AS running,
         lead(moment) OVER (PARTITION BY driver_id, shift_start ORDER BY moment) AS until
  FROM moments GROUP BY driver_id, shift_start, moment
), occupied AS (
  SELECT driver_id, shift_start, sum(date_diff('second', moment, until)) AS seconds
  FROM steps WHERE running > 0 GROUP BY driver_id, shift_start
)
SELECT driver_id, shift_start, max(dropoff_ts) AS shift_end, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles,
       CAST(any_value(seconds) / 60.0 AS DOUBLE) AS occupied_minutes,
       CAST(100.0 * any_value(seconds) / date_diff('second', shift_start, max(dropoff_ts)) AS DOUBLE) AS occupied_pct,
       sum(fare_amount) AS fare_total
FROM members JOIN occupied USING (driver_id, shift_start) GROUP BY driver_id, shift_start
