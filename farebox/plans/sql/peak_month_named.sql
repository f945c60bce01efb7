WITH m AS (
  SELECT taxi_type, CAST(month(pickup_ts) AS INTEGER) AS month, count(*) AS trips FROM clean_trips GROUP BY ALL
)
SELECT taxi_type, month, monthname(make_date(2000, month, 1)) AS month_name, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY taxi_type ORDER BY trips DESC, month ASC) AS rn FROM m
) WHERE rn = 1
