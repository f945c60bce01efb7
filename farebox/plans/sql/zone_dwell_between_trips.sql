WITH following AS (
  SELECT a.trip, a.DOLocationID AS location_id, a.dropoff_ts, b.pickup_ts AS next_ts, b.PULocationID AS next_zone,
         row_number() OVER (PARTITION BY a.trip ORDER BY b.pickup_ts NULLS LAST, b.PULocationID NULLS LAST) AS place
  FROM log_trips a LEFT JOIN log_trips b
    ON a.vehicle_id IS NOT DISTINCT FROM b.vehicle_id AND b.pickup_ts >= a.dropoff_ts
), waits AS (
  SELECT location_id, hour(dropoff_ts) AS hour,
         CASE WHEN next_zone = location_id THEN date_diff('second', dropoff_ts, next_ts) / 60.0 END AS wait
  FROM following WHERE place = 1
)
SELECT location_id, CAST(hour AS INTEGER) AS hour, count(*) AS dropoffs, count(wait) AS stayed,
       CAST(quantile_disc(wait, 0.5) AS DOUBLE) AS median_wait_minutes
FROM waits GROUP BY location_id, hour
