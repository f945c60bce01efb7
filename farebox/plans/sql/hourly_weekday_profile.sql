WITH c AS (
  SELECT taxi_type, CAST(dayofweek(pickup_ts) + 1 AS INTEGER) AS day_of_week, CAST(hour(pickup_ts) AS INTEGER) AS hour,
         count(*) AS trips
  FROM clean_trips GROUP BY ALL
)
SELECT *, 100.0 * trips / sum(trips) OVER (PARTITION BY taxi_type) AS share_pct FROM c
