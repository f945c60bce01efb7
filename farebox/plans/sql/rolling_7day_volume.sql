WITH d AS (
  SELECT taxi_type, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips FROM clean_trips GROUP BY ALL
)
SELECT a.taxi_type, a.pickup_date, a.trips, CAST(sum(b.trips) AS BIGINT) AS trips_7d, sum(b.trips) / 7.0 AS avg_7d
FROM d a JOIN d b ON a.taxi_type = b.taxi_type AND b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY a.taxi_type, a.pickup_date, a.trips
