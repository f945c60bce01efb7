WITH counts AS (
  SELECT taxi_type, 'pickup' AS role, pickup_borough AS borough, count(*) AS trips FROM enriched_trips GROUP BY ALL
  UNION ALL
  SELECT taxi_type, 'dropoff' AS role, dropoff_borough AS borough, count(*) AS trips FROM enriched_trips GROUP BY ALL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY taxi_type, role ORDER BY trips DESC, borough ASC NULLS LAST) AS INTEGER) AS rank
  FROM counts
)
SELECT taxi_type, role, rank, borough, trips FROM ranked WHERE rank <= 5
