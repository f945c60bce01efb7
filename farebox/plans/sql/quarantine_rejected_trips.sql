SELECT taxi_type, raw_pickup, raw_dropoff, trip_distance, fare_amount,
  CASE WHEN pickup_ts IS NULL THEN 'bad_pickup'
       WHEN dropoff_ts IS NULL THEN 'bad_dropoff'
       WHEN NOT coalesce(trip_distance >= 0 AND CAST(trip_distance AS VARCHAR) NOT ILIKE '%nan%', false) THEN 'bad_distance'
       ELSE 'bad_fare' END AS reason
FROM validated WHERE NOT coalesce(passes, false)
