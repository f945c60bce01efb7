SELECT taxi_type, pickup_borough, CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month,
       count(*) AS trips, avg(fare_amount / trip_distance) AS avg_fare_per_mile
FROM enriched_trips WHERE trip_distance > 0 GROUP BY ALL
