WITH s AS (
  SELECT taxi_type, pickup_borough, CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month,
         count(*) FILTER (WHERE passenger_count = 1) AS solo_trips, count(*) AS total_trips
  FROM enriched_trips GROUP BY ALL
)
SELECT *, CAST((20000 * solo_trips + total_trips) // (2 * total_trips) AS DOUBLE) / 100 AS solo_pct FROM s
