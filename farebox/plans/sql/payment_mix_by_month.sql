WITH c AS (
  SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month, payment_type,
         count(*) AS trips, sum(fare_amount) AS fare_total
  FROM validated WHERE passes GROUP BY ALL
)
SELECT *, 100.0 * trips / sum(trips) OVER (PARTITION BY taxi_type, year, month) AS share_pct FROM c
