WITH different AS (
  SELECT taxi_type, tpep_pickup_datetime AS raw_pickup, tpep_dropoff_datetime AS raw_dropoff, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, total_amount, airport_fee
  FROM (SELECT DISTINCT * FROM yellow_trips)
  UNION ALL
  SELECT taxi_type, lpep_pickup_datetime, lpep_dropoff_datetime, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, total_amount, NULL
  FROM (SELECT DISTINCT * FROM green_trips)
), amounts AS (
  SELECT taxi_type, TRY_CAST(NULLIF(regexp_extract(raw_pickup, '^\s*(\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)\s*$', 1), '') AS TIMESTAMP) AS pickup_ts,
         CASE WHEN fare_amount IS NULL OR isnan(fare_amount) THEN 0 ELSE fare_amount END AS fare_amount,
         CASE WHEN extra IS NULL OR isnan(extra) THEN 0 ELSE extra END AS extra,
         CASE WHEN mta_tax IS NULL OR isnan(mta_tax) THEN 0 ELSE mta_tax END AS mta_tax,
         CASE WHEN tip_amount IS NULL OR isnan(tip_amount) THEN 0 ELSE tip_amount END AS tip_amount,
         CASE WHEN tolls_amount IS NULL OR isnan(tolls_amount) THEN 0 ELSE tolls_amount END AS tolls_amount,
         CASE WHEN improvement_surcharge IS NULL OR isnan(improvement_surcharge) THEN 0 ELSE improvement_surcharge END AS improvement_surcharge,
         CASE WHEN congestion_surcharge IS NULL OR isnan(congestion_surcharge) THEN 0 ELSE congestion_surcharge END AS congestion_surcharge,
         CASE WHEN airport_fee IS NULL OR isnan(airport_fee) THEN 0 ELSE airport_fee END AS airport_fee,
         CASE WHEN total_amount IS NULL OR isnan(total_amount) THEN 0 ELSE total_amount END AS total_amount
  FROM different
)
SELECT taxi_type, CAST(year(pickup_ts) AS INTEGER) AS year, CAST(month(pickup_ts) AS INTEGER) AS month,
       count(*) AS records, count(*) FILTER (total_amount < 0) AS refunds,
       round(sum(fare_amount), 2) AS fare_amount,
       round(sum(extra), 2) AS extra,
       round(sum(mta_tax), 2) AS mta_tax,
       round(sum(tip_amount), 2) AS tip_amount,
       round(sum(tolls_amount), 2) AS tolls_amount,
       round(sum(improvement_surcharge), 2) AS improvement_surcharge,
       round(sum(congestion_surcharge), 2) AS congestion_surcharge,
       CASE WHEN taxi_type <> 'green_taxi' THEN round(sum(airport_fee), 2) END AS airport_fee,
       round(sum(total_amount), 2) AS total_amount,
       count(*) FILTER (round(abs(total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge + congestion_surcharge + airport_fee)), 6) >= 0.005) AS unbalanced
FROM amounts WHERE pickup_ts IS NOT NULL GROUP BY taxi_type, year(pickup_ts), month(pickup_ts)
