WITH RECURSIVE copies AS (
  SELECT DISTINCT * FROM yellow_trips
), green_copies AS (
  SELECT DISTINCT * FROM green_trips
), once AS (
  SELECT taxi_type, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff, PULocationID AS pu, DOLocationID AS zone,
         passenger_count, trip_distance, fare_amount FROM copies
  UNION ALL
  SELECT taxi_type, lpep_pickup_datetime, lpep_dropoff_datetime, PULocationID, DOLocationID,
         passenger_count, trip_distance, fare_amount FROM green_copies
), timed AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(pickup, '^\s*(\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s*$', 1), '') AS TIMESTAMP) AS pickup_ts,
    TRY_CAST(NULLIF(regexp_extract(dropoff, '^\s*(\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s*$', 1), '') AS TIMESTAMP) AS dropoff_ts
  FROM once
), trips AS (
  SELECT taxi_type, pu, zone, pickup_ts, trip_distance, greatest(coalesce(CAST(passenger_count AS INTEGER), 1), 1) AS riders,
         row_number() OVER (PARTITION BY taxi_type, pu, zone ORDER BY pickup_ts, greatest(coalesce(CAST(passenger_count AS INTEGER), 1), 1), trip_distance) AS place
  FROM timed
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND trip_distance >= 0 AND CAST(trip_distance AS VARCHAR) NOT ILIKE '%nan%'
    AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT ILIKE '%nan%'
), walked AS (
  SELECT taxi_type, pu, zone, place, trip_distance, pickup_ts AS first_pickup, riders, place AS ride FROM trips WHERE place = 1
  UNION ALL
  SELECT t.taxi_type, t.pu, t.zone, t.place, t.trip_distance,
         CASE WHEN t.pickup_ts <= w.first_pickup + INTERVAL 10 MINUTE AND w.riders + t.riders <= 4 THEN w.first_pickup ELSE t.pickup_ts END,
         CASE WHEN t.pickup_ts <= w.first_pickup + INTERVAL 10 MINUTE AND w.riders + t.riders <= 4 THEN w.riders + t.riders ELSE t.riders END,
         CASE WHEN t.pickup_ts <= w.first_pickup + INTERVAL 10 MINUTE AND w.riders + t.riders <= 4 THEN w.ride ELSE t.place END
  FROM walked w JOIN trips t
    ON t.taxi_type = w.taxi_type AND t.place = w.place + 1
   AND t.pu IS NOT DISTINCT FROM w.pu AND t.zone IS NOT DISTINCT FROM w.zone
), rides AS (
  SELECT taxi_type, hour(first_pickup) AS hour, count(*) AS n, sum(trip_distance) AS alone, max(trip_distance) AS shared
  FROM walked GROUP BY taxi_type, pu, zone, ride, first_pickup
)
SELECT taxi_type, CAST(hour AS INTEGER) AS hour, CAST(sum(n) AS BIGINT) AS trips, count(*) AS rides,
       sum(alone) AS miles_alone, sum(shared) AS miles_shared
FROM rides GROUP BY taxi_type, hour
