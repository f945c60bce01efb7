SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month, count(*) AS trips
FROM clean_trips GROUP BY ALL
