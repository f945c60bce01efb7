WITH r AS (
  SELECT taxi_type, pickup_borough, pu_location_id, any_value(pickup_zone) AS pickup_zone, count(*) AS trips
  FROM enriched_trips WHERE pickup_borough IS NOT NULL GROUP BY taxi_type, pickup_borough, pu_location_id
)
SELECT taxi_type, pickup_borough, rank, pu_location_id, pickup_zone, trips FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY taxi_type, pickup_borough ORDER BY trips DESC, pu_location_id) AS INTEGER) AS rank FROM r
) WHERE rank <= 3
