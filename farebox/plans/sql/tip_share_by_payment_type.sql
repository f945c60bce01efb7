SELECT taxi_type, payment_type, count(*) AS trips, count(*) FILTER (WHERE tip_amount > 0) AS tipped_trips,
       sum(tip_amount) AS tip_total,
       CASE WHEN sum(fare_amount) <> 0 THEN 100.0 * sum(tip_amount) / sum(fare_amount) END AS tip_pct
FROM validated WHERE passes GROUP BY ALL
