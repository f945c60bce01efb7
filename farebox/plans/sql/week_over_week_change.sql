WITH w AS (
  SELECT taxi_type, CAST(date_trunc('week', pickup_ts) AS DATE) AS week_start, count(*) AS trips FROM clean_trips GROUP BY ALL
)
SELECT a.taxi_type, a.week_start, a.trips, b.trips AS prev_trips,
       100.0 * (a.trips - b.trips) / b.trips AS change_pct
FROM w a LEFT JOIN w b ON a.taxi_type = b.taxi_type AND b.week_start = a.week_start - 7
