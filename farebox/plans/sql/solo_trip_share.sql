WITH s AS (
  SELECT taxi_type, count(*) FILTER (WHERE passenger_count = 1) AS solo_trips, count(*) AS total_trips
  FROM clean_trips GROUP BY ALL
)
SELECT taxi_type, solo_trips, total_trips,
       CAST((20000 * solo_trips + total_trips) // (2 * total_trips) AS DOUBLE) / 100 AS solo_pct
FROM s
