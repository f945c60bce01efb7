WITH y AS (
  SELECT taxi_type, tpep_pickup_datetime AS raw_pickup, tpep_dropoff_datetime AS raw_dropoff,
         PULocationID AS pu_location_id, DOLocationID AS do_location_id, trip_distance, fare_amount, total_amount,
         count(*) AS copies
  FROM yellow_trips GROUP BY taxi_type, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee HAVING count(*) > 1
), g AS (
  SELECT taxi_type, lpep_pickup_datetime AS raw_pickup, lpep_dropoff_datetime AS raw_dropoff,
         PULocationID AS pu_location_id, DOLocationID AS do_location_id, trip_distance, fare_amount, total_amount,
         count(*) AS copies
  FROM green_trips GROUP BY taxi_type, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge HAVING count(*) > 1
)
SELECT * FROM y UNION ALL SELECT * FROM g
