WITH d AS (
  SELECT taxi_type, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips FROM clean_trips GROUP BY ALL
)
SELECT taxi_type, year, month, pickup_date, trips FROM (
  SELECT *, CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
    row_number() OVER (PARTITION BY taxi_type, year(pickup_date), month(pickup_date) ORDER BY trips DESC, pickup_date) AS rn
  FROM d
) WHERE rn = 1
