SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY pickup_ts NULLS LAST, dropoff_ts NULLS LAST,
           pu_location_id NULLS LAST, do_location_id NULLS LAST, fare_amount NULLS LAST, trip_distance NULLS LAST,
           passenger_count NULLS LAST) AS INTEGER) AS row_number, *
  FROM enriched_trips
) WHERE row_number <= 20
