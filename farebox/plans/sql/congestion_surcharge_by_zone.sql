SELECT taxi_type, CAST(pu_location_id AS BIGINT) AS pu_location_id, CAST(year(pickup_ts) AS INTEGER) AS year,
       CAST(month(pickup_ts) AS INTEGER) AS month, count(*) AS trips,
       count(*) FILTER (WHERE congestion_surcharge > 0) AS charged_trips,
       100.0 * count(*) FILTER (WHERE congestion_surcharge > 0) / count(*) AS charged_pct,
       sum(congestion_surcharge) AS surcharge_total
FROM validated WHERE passes GROUP BY ALL
