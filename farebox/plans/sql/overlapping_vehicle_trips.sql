SELECT vehicle_id, driver_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, overlapping_trips
FROM (
  SELECT a.trip, a.vehicle_id, a.driver_id, a.pickup_ts, a.dropoff_ts, a.PULocationID AS pu_location_id,
         a.DOLocationID AS do_location_id, count(*) AS overlapping_trips
  FROM log_trips a JOIN log_trips b
    ON a.vehicle_id IS NOT DISTINCT FROM b.vehicle_id AND a.trip <> b.trip
   AND a.pickup_ts < b.dropoff_ts AND b.pickup_ts < a.dropoff_ts
  GROUP BY ALL
)
