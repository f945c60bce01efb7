SELECT taxi_type, 'pickup' AS role, pickup_borough AS borough, count(*) AS trips
FROM enriched_trips GROUP BY ALL
UNION ALL
SELECT taxi_type, 'dropoff' AS role, dropoff_borough AS borough, count(*) AS trips
FROM enriched_trips GROUP BY ALL
