SELECT taxi_type, pickup_borough, dropoff_borough, count(*) AS trips, avg(fare_amount) AS avg_fare
FROM enriched_trips GROUP BY ALL
