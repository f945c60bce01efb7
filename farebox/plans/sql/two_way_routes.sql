WITH r AS (
  SELECT taxi_type, pu_location_id, do_location_id, count(*) AS trips FROM clean_trips
  WHERE pu_location_id <> do_location_id GROUP BY ALL
), p AS (
  SELECT taxi_type, least(pu_location_id, do_location_id) AS zone_a, greatest(pu_location_id, do_location_id) AS zone_b,
         CAST(sum(CASE WHEN pu_location_id < do_location_id THEN trips ELSE 0 END) AS BIGINT) AS trips_a_to_b,
         CAST(sum(CASE WHEN pu_location_id > do_location_id THEN trips ELSE 0 END) AS BIGINT) AS trips_b_to_a
  FROM r GROUP BY ALL
)
SELECT *, 100.0 * least(trips_a_to_b, trips_b_to_a) / (trips_a_to_b + trips_b_to_a) AS balance_pct
FROM p WHERE trips_a_to_b > 0 AND trips_b_to_a > 0
