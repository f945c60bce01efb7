WITH r AS (
  SELECT taxi_type, VendorID,
    CASE WHEN coalesce(passes, false) THEN NULL
         WHEN pickup_ts IS NULL THEN 'bad_pickup'
         WHEN dropoff_ts IS NULL THEN 'bad_dropoff'
         WHEN NOT coalesce(trip_distance >= 0 AND CAST(trip_distance AS VARCHAR) NOT ILIKE '%nan%', false) THEN 'bad_distance'
         ELSE 'bad_fare' END AS reason
  FROM validated
)
SELECT taxi_type, VendorID AS vendor_id, count(*) AS raw_rows, count(reason) AS rejected_rows,
       100.0 * count(reason) / count(*) AS rejected_pct,
       count(*) FILTER (WHERE reason = 'bad_pickup') AS bad_pickup,
       count(*) FILTER (WHERE reason = 'bad_dropoff') AS bad_dropoff,
       count(*) FILTER (WHERE reason = 'bad_distance') AS bad_distance,
       count(*) FILTER (WHERE reason = 'bad_fare') AS bad_fare
FROM r GROUP BY taxi_type, VendorID
