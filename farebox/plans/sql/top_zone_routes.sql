WITH r AS (SELECT taxi_type, pu_location_id, do_location_id, count(*) AS trips FROM clean_trips GROUP BY ALL)
SELECT taxi_type, rank, pu_location_id, do_location_id, trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY taxi_type ORDER BY trips DESC, pu_location_id, do_location_id) AS INTEGER) AS rank FROM r
) WHERE rank <= 10
