WITH placed AS (
  SELECT t.*, CAST(date_trunc('month', pickup_ts) AS DATE) AS month, CAST(pickup_ts AS DATE) AS date, p.borough AS pickup, d.borough AS dropoff
  FROM log_trips t LEFT JOIN zones p ON p.location_id = t.PULocationID LEFT JOIN zones d ON d.location_id = t.DOLocationID
), first_level AS (
  SELECT *, len(list_distinct(list(driver_id) OVER (PARTITION BY month, PULocationID, DOLocationID))) >= 5 AS released FROM placed
), second_level AS (
  SELECT * EXCLUDE (released), len(list_distinct(list(driver_id) OVER (PARTITION BY date, pickup, dropoff))) >= 5 AS released
  FROM first_level WHERE NOT coalesce(released, FALSE)
), third_level AS (
  SELECT * EXCLUDE (released), len(list_distinct(list(driver_id) OVER (PARTITION BY month, pickup, dropoff))) >= 5 AS released
  FROM second_level WHERE NOT coalesce(released, FALSE)
), released AS (
  SELECT 1 AS level, month AS period_start, CAST(PULocationID AS VARCHAR) AS pickup_area, CAST(DOLocationID AS VARCHAR) AS dropoff_area, fare_amount
  FROM first_level WHERE released
  UNION ALL SELECT 2, date, pickup, dropoff, fare_amount FROM second_level WHERE released
  UNION ALL SELECT 3, month, pickup, dropoff, fare_amount FROM third_level WHERE released
)
SELECT level, period_start, pickup_area, dropoff_area, count(*) AS trips, sum(fare_amount) AS fare_total
FROM released GROUP BY level, period_start, pickup_area, dropoff_area
