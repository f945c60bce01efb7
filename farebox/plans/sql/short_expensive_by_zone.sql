WITH p AS (
  SELECT taxi_type, pu_location_id,
         count(*) FILTER (WHERE fare_amount > 50 AND trip_distance < 1) AS trips, count(*) AS total
  FROM clean_trips WHERE pickup_ts >= TIMESTAMP '2023-01-01' AND pickup_ts < TIMESTAMP '2024-01-01'
  GROUP BY ALL
)
SELECT taxi_type, pu_location_id, trips, 100.0 * trips / total AS share_pct FROM p WHERE trips > 0
