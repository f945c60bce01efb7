SELECT taxi_type, 'pickup' AS role, pu_location_id AS location_id, count(*) AS trips FROM clean_trips
WHERE pu_location_id NOT IN (SELECT location_id FROM zones) GROUP BY ALL
UNION ALL
SELECT taxi_type, 'dropoff' AS role, do_location_id AS location_id, count(*) AS trips FROM clean_trips
WHERE do_location_id NOT IN (SELECT location_id FROM zones) GROUP BY ALL
