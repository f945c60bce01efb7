WITH different AS (
  SELECT taxi_type, tpep_pickup_datetime AS raw_pickup, tpep_dropoff_datetime AS raw_dropoff, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, total_amount, airport_fee
  FROM (SELECT DISTINCT * FROM yellow_trips)
  UNION ALL
  SELECT taxi_type, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, total_amount, NULL
  FROM (SELECT DISTINCT * FROM green_trips)
), trips AS (
  SELECT taxi_type,
         TRY_CAST(NULLIF(regexp_extract(raw_pickup, '^\s*(\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s*$', 1), '') AS TIMESTAMP) AS pickup_ts,
         TRY_CAST(NULLIF(regexp_extract(raw_dropoff, '^\s*(\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s*$', 1), '') AS TIMESTAMP) AS dropoff_ts
  FROM different
  WHERE trip_distance >= 0 AND NOT isnan(trip_distance) AND fare_amount >= 0 AND NOT isnan(fare_amount)
), busy AS (
  SELECT * FROM trips WHERE dropoff_ts > pickup_ts
), moments AS (
  SELECT DISTINCT taxi_type, pickup_ts AS moment FROM busy
  UNION
  SELECT DISTINCT taxi_type, unnest(generate_series(date_trunc('day', pickup_ts) + INTERVAL 1 DAY,
                                                    dropoff_ts - INTERVAL 1 SECOND, INTERVAL 1 DAY)) FROM busy
), changes AS (
  SELECT taxi_type, pickup_ts AS moment, 1 AS change FROM busy
  UNION ALL SELECT taxi_type, dropoff_ts, -1 FROM busy
  UNION ALL SELECT taxi_type, moment, 0 FROM moments
), running AS (
  SELECT taxi_type, moment, sum(sum(change)) OVER (PARTITION BY taxi_type ORDER BY moment) AS trips FROM changes GROUP BY taxi_type, moment
), ranked AS (
  SELECT taxi_type, CAST(moment AS DATE) AS date, moment, trips,
         row_number() OVER (PARTITION BY taxi_type, CAST(moment AS DATE) ORDER BY trips DESC, moment) AS place
  FROM running WHERE trips > 0
)
SELECT taxi_type, date, CAST(trips AS BIGINT) AS peak_trips, moment AS peak_at FROM ranked WHERE place = 1
