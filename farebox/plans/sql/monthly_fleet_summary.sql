WITH s AS (
  SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month,
         count(*) AS trips, sum(fare_amount) AS fare_total,
         avg(CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END) AS avg_fare_per_mile,
         count(*) FILTER (WHERE passenger_count = 1) AS solo,
         count(*) FILTER (WHERE coalesce(pickup_service_zone = 'Airports', false) OR coalesce(dropoff_service_zone = 'Airports', false)) AS airport
  FROM enriched_trips GROUP BY ALL
)
SELECT taxi_type, year, month, trips, fare_total, avg_fare_per_mile,
       CAST((20000 * solo + trips) // (2 * trips) AS DOUBLE) / 100 AS solo_pct,
       CAST((20000 * airport + trips) // (2 * trips) AS DOUBLE) / 100 AS airport_pct
FROM s
