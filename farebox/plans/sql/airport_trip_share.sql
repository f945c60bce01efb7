WITH s AS (
  SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month,
         count(*) FILTER (WHERE coalesce(pickup_service_zone = 'Airports', false) OR coalesce(dropoff_service_zone = 'Airports', false)) AS airport_trips,
         count(*) AS total_trips
  FROM enriched_trips GROUP BY ALL
)
SELECT *, CAST((20000 * airport_trips + total_trips) // (2 * total_trips) AS DOUBLE) / 100 AS airport_pct FROM s
