SELECT taxi_type, pickup_borough, CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month,
       count(*) AS trips, sum(fare_amount) AS fare_total, sum(fare_amount) / count(*) AS avg_fare
FROM enriched_trips GROUP BY ALL
