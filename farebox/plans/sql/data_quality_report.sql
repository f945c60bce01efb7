WITH flags AS (
  SELECT v.taxi_type,
    v.pickup_ts IS NULL AS bad_pickup,
    v.dropoff_ts IS NULL AS bad_dropoff,
    v.raw_dropoff IS NULL AS null_dropoff,
    NOT coalesce(v.trip_distance >= 0 AND CAST(v.trip_distance AS VARCHAR) NOT ILIKE '%nan%', false) AS bad_distance,
    NOT coalesce(v.fare_amount >= 0 AND CAST(v.fare_amount AS VARCHAR) NOT ILIKE '%nan%', false) AS bad_fare,
    coalesce(v.trip_distance = 0 AND CAST(v.trip_distance AS VARCHAR) NOT ILIKE '%nan%', false) AS zero_distance,
    v.passenger_count IS NULL AS null_passengers,
    coalesce(year(v.pickup_ts) <> 2023, false) AS outside_2023,
    coalesce(v.dropoff_ts < v.pickup_ts, false) AS dropoff_before_pickup,
    v.pu_location_id NOT IN (SELECT location_id FROM zones) OR v.pu_location_id IS NULL AS no_pickup_zone,
    v.do_location_id NOT IN (SELECT location_id FROM zones) OR v.do_location_id IS NULL AS no_dropoff_zone
  FROM validated v
), copies AS (
  SELECT 'yellow_taxi' AS taxi_type, sum(c - 1) AS extra_copies FROM (SELECT count(*) AS c FROM yellow_trips GROUP BY taxi_type, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee HAVING count(*) > 1)
  UNION ALL
  SELECT 'green_taxi', sum(c - 1) FROM (SELECT count(*) AS c FROM green_trips GROUP BY taxi_type, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge HAVING count(*) > 1)
), wide AS (
  SELECT f.taxi_type,
    count(*) FILTER (WHERE bad_pickup) AS bad_pickup,
    count(*) FILTER (WHERE bad_dropoff) AS bad_dropoff,
    count(*) FILTER (WHERE null_dropoff) AS null_dropoff,
    count(*) FILTER (WHERE bad_distance) AS bad_distance,
    count(*) FILTER (WHERE bad_fare) AS bad_fare,
    count(*) FILTER (WHERE zero_distance) AS zero_distance,
    count(*) FILTER (WHERE null_passengers) AS null_passengers,
    count(*) FILTER (WHERE outside_2023) AS outside_2023,
    count(*) FILTER (WHERE dropoff_before_pickup) AS dropoff_before_pickup,
    count(*) FILTER (WHERE no_pickup_zone) AS no_pickup_zone,
    count(*) FILTER (WHERE no_dropoff_zone) AS no_dropoff_zone,
    CAST(coalesce(any_value(c.extra_copies), 0) AS BIGINT) AS extra_copies
  FROM flags f LEFT JOIN copies c ON c.taxi_type = f.taxi_type
  GROUP BY f.taxi_type
)
UNPIVOT wide ON COLUMNS(* EXCLUDE (taxi_type)) INTO NAME "check" VALUE "rows"
