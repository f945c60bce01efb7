SELECT CAST(dayofweek(pickup_ts) + 1 AS INTEGER) AS day_of_week, dayname(pickup_ts) AS day_name, count(*) AS trips
FROM clean_trips
WHERE taxi_type = 'yellow_taxi' AND fare_amount > 50 AND trip_distance < 1
  AND pickup_ts >= TIMESTAMP '2023-01-01 00:00:00' AND pickup_ts < TIMESTAMP '2023-01-08 00:00:00'
GROUP BY ALL
