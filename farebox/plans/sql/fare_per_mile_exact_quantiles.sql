WITH r AS (
  SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month,
         fare_amount / trip_distance AS r
  FROM clean_trips WHERE trip_distance > 0
), k AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_type, year, month ORDER BY r) AS rn,
         count(*) OVER (PARTITION BY taxi_type, year, month) AS n
  FROM r
)
SELECT taxi_type, year, month, max(n) AS n,
       max(CASE WHEN rn = ceil(0.5 * n) THEN r END) AS p50,
       max(CASE WHEN rn = ceil(0.9 * n) THEN r END) AS p90,
       max(CASE WHEN rn = ceil(0.99 * n) THEN r END) AS p99
FROM k GROUP BY ALL
