WITH d AS (
  SELECT taxi_type, CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS trips FROM clean_trips GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_type, year(pickup_date), month(pickup_date) ORDER BY trips) AS rn,
         count(*) OVER (PARTITION BY taxi_type, year(pickup_date), month(pickup_date)) AS n
  FROM d
), q AS (
  SELECT taxi_type, year(pickup_date) AS y, month(pickup_date) AS m,
         max(CASE WHEN rn = ceil(0.4 * n) THEN trips END) AS q_lo,
         max(CASE WHEN rn = ceil(0.6 * n) THEN trips END) AS q_hi
  FROM r GROUP BY ALL
)
SELECT d.taxi_type, d.pickup_date, d.trips, q.q_lo, q.q_hi,
  CASE WHEN d.trips > q.q_hi + 1.5 * (q.q_hi - q.q_lo) THEN 'High'
       WHEN d.trips < q.q_lo - 1.5 * (q.q_hi - q.q_lo) THEN 'Low' ELSE 'Normal' END AS anomaly
FROM d JOIN q ON d.taxi_type = q.taxi_type AND year(d.pickup_date) = q.y AND month(d.pickup_date) = q.m
