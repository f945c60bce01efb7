WITH h AS (SELECT taxi_type, pu_location_id, hour(pickup_ts) AS hour, count(*) AS trips FROM clean_trips GROUP BY ALL)
SELECT taxi_type, pu_location_id, CAST(sum(trips) AS BIGINT) AS total_trips,
       CAST(arg_max(hour, trips * 100 - hour) AS INTEGER) AS peak_hour, max(trips) AS peak_trips
FROM h GROUP BY ALL
