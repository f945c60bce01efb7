WITH m AS (
  SELECT CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month,
         count(*) FILTER (WHERE taxi_type = 'yellow_taxi') AS yellow_trips,
         count(*) FILTER (WHERE taxi_type = 'green_taxi') AS green_trips
  FROM clean_trips GROUP BY ALL
)
SELECT year, month, yellow_trips, green_trips, 100.0 * green_trips / (yellow_trips + green_trips) AS green_share_pct FROM m
