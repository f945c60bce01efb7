raw_unified AS (
  SELECT taxi_type, VendorID, tpep_pickup_datetime AS raw_pickup, tpep_dropoff_datetime AS raw_dropoff,
         PULocationID AS pu_location_id, DOLocationID AS do_location_id,
         passenger_count, trip_distance, fare_amount, payment_type, tip_amount, total_amount, congestion_surcharge
  FROM yellow_trips
  UNION ALL
  SELECT taxi_type, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
         PULocationID, DOLocationID,
         passenger_count, trip_distance, fare_amount, payment_type, tip_amount, total_amount, congestion_surcharge
  FROM green_trips
),
raw_parsed AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(raw_pickup, '^\s*(\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s*$', 1), '') AS TIMESTAMP) AS pickup_ts,
    TRY_CAST(NULLIF(regexp_extract(raw_dropoff, '^\s*(\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s*$', 1), '') AS TIMESTAMP) AS dropoff_ts
  FROM raw_unified
),
validated AS (
  SELECT *,
    (pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
     AND trip_distance >= 0 AND CAST(trip_distance AS VARCHAR) NOT ILIKE '%nan%'
     AND fare_amount >= 0 AND CAST(fare_amount AS VARCHAR) NOT ILIKE '%nan%') AS passes,
    (pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
     AND trip_distance > -1 AND CAST(trip_distance AS VARCHAR) NOT ILIKE '%nan%'
     AND fare_amount > -1 AND CAST(fare_amount AS VARCHAR) NOT ILIKE '%nan%') AS passes_truncated
  FROM raw_parsed
),
clean_trips AS (
  SELECT taxi_type, pickup_ts, dropoff_ts, CAST(pu_location_id AS BIGINT) AS pu_location_id,
         CAST(do_location_id AS BIGINT) AS do_location_id, TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         trip_distance, fare_amount
  FROM validated WHERE passes
),
clean_trips_truncated AS (
  SELECT taxi_type, pickup_ts, dropoff_ts, CAST(pu_location_id AS BIGINT) AS pu_location_id,
         CAST(do_location_id AS BIGINT) AS do_location_id, TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,
         trip_distance, fare_amount
  FROM validated WHERE passes_truncated
),
zones AS (
  SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone, service_zone
  FROM taxi_zones
),
enriched_trips AS (
  SELECT t.*,
         pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
         dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
  FROM clean_trips t
  LEFT JOIN zones pz ON pz.location_id = t.pu_location_id
  LEFT JOIN zones dz ON dz.location_id = t.do_location_id
),
log_parsed AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(pickup_datetime, '^\s*(\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s*$', 1), '') AS TIMESTAMP) AS pickup_ts,
    TRY_CAST(NULLIF(regexp_extract(dropoff_datetime, '^\s*(\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s*$', 1), '') AS TIMESTAMP) AS dropoff_ts
  FROM (SELECT DISTINCT * FROM vehicle_trips)
),
log_trips AS (
  SELECT *, row_number() OVER () AS trip FROM log_parsed
  WHERE dropoff_ts > pickup_ts AND trip_distance >= 0 AND NOT isnan(trip_distance)
    AND fare_amount >= 0 AND NOT isnan(fare_amount)
)
