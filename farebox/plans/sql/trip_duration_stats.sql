WITH t AS (
  SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month,
         epoch(dropoff_ts - pickup_ts) / 60.0 AS d
  FROM clean_trips
), p AS (
  SELECT taxi_type, year, month, d, row_number() OVER (PARTITION BY taxi_type, year, month ORDER BY d) AS rn,
         count(*) OVER (PARTITION BY taxi_type, year, month) AS m
  FROM t WHERE d > 0
), med AS (
  SELECT taxi_type, year, month, max(CASE WHEN rn = ceil(0.5 * m) THEN d END) AS median_minutes FROM p GROUP BY ALL
), agg AS (
  SELECT taxi_type, year, month, count(*) AS n, count(*) FILTER (WHERE d < 0) AS n_negative,
         count(*) FILTER (WHERE d = 0) AS n_zero, avg(CASE WHEN d > 0 THEN d END) AS mean_minutes
  FROM t GROUP BY ALL
)
SELECT agg.*, med.median_minutes FROM agg LEFT JOIN med USING (taxi_type, year, month)
