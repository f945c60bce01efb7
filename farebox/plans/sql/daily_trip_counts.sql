SELECT taxi_type, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips FROM clean_trips GROUP BY ALL
