WITH records AS (
  SELECT row_number() OVER () AS record, * FROM (
    SELECT taxi_type, tpep_pickup_datetime AS raw_pickup, PULocationID AS pu_location_id, DOLocationID AS do_location_id,
           total_amount, congestion_surcharge, airport_fee, TRUE AS has_fee,
           total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount - improvement_surcharge AS gap
    FROM yellow_trips
    UNION ALL
    SELECT taxi_type, lpep_pickup_datetime, PULocationID, DOLocationID, total_amount, congestion_surcharge, NULL, FALSE,
           total_amount - fare_amount - extra - mta_tax - tip_amount - tolls_amount - improvement_surcharge
    FROM green_trips)
), marked AS (
  SELECT *, congestion_surcharge IS NULL OR (has_fee AND airport_fee IS NULL) AS damaged FROM records
), pairs AS (
  SELECT taxi_type, congestion_surcharge + 0.0 AS surcharge, airport_fee + 0.0 AS fee, count(*) AS n
  FROM marked WHERE NOT damaged GROUP BY ALL
), matched AS (
  SELECT m.record, p.surcharge, p.fee, row_number() OVER (PARTITION BY m.record ORDER BY p.n DESC, p.surcharge) AS place
  FROM marked m JOIN pairs p ON m.taxi_type = p.taxi_type
    AND abs(m.gap - p.surcharge - coalesce(p.fee, 0)) < 0.005
    AND (m.congestion_surcharge IS NULL OR m.congestion_surcharge = p.surcharge)
    AND (m.airport_fee IS NULL OR m.airport_fee = p.fee)
  WHERE m.damaged AND NOT isnan(m.gap)
)
SELECT taxi_type, raw_pickup, pu_location_id, do_location_id, total_amount,
       CASE WHEN place = 1 THEN surcharge ELSE congestion_surcharge END AS congestion_surcharge,
       CASE WHEN place = 1 THEN fee ELSE airport_fee END AS airport_fee, place IS NOT NULL AS restored
FROM marked LEFT JOIN (SELECT * FROM matched WHERE place = 1) USING (record) WHERE damaged
