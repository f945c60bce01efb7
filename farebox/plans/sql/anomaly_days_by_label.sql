WITH daily AS (
  SELECT CAST(pickup_ts AS DATE) AS d, count(*) AS trips FROM clean_trips
  WHERE taxi_type = 'yellow_taxi' AND pickup_ts >= TIMESTAMP '2023-06-01' AND pickup_ts < TIMESTAMP '2023-07-01'
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY trips) AS rn, count(*) OVER () AS n FROM daily
), q AS (
  SELECT max(CASE WHEN rn = ceil(0.4 * n) THEN trips END) AS q_lo,
         max(CASE WHEN rn = ceil(0.6 * n) THEN trips END) AS q_hi FROM ranked
), labelled AS (
  SELECT strftime(d, '%Y-%m-%d') AS date, trips AS count,
    CASE WHEN trips > q_hi + 1.5 * (q_hi - q_lo) THEN 'High'
         WHEN trips < q_lo - 1.5 * (q_hi - q_lo) THEN 'Low' ELSE 'Normal' END AS anomaly
  FROM daily, q
)
SELECT * FROM labelled WHERE anomaly IN ('High', 'Low')
