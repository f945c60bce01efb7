WITH m AS (
  SELECT fare_amount / trip_distance AS fare_per_mile FROM clean_trips
  WHERE taxi_type = 'yellow_taxi' AND pickup_ts >= TIMESTAMP '2023-03-01' AND pickup_ts < TIMESTAMP '2023-04-01'
    AND trip_distance > 0
)
SELECT fare_per_mile, avg(fare_per_mile) OVER () AS avg_fare_per_mile FROM m
