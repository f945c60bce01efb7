WITH s AS (
  SELECT taxi_type, pickup_borough, CAST(hour(pickup_ts) AS INTEGER) AS hour,
         trip_distance / (epoch(dropoff_ts - pickup_ts) / 3600.0) AS mph
  FROM enriched_trips WHERE dropoff_ts > pickup_ts AND trip_distance > 0
), r AS (
  SELECT *, row_number() OVER (PARTITION BY taxi_type, pickup_borough, hour ORDER BY mph) AS rn,
         count(*) OVER (PARTITION BY taxi_type, pickup_borough, hour) AS n
  FROM s
)
SELECT taxi_type, pickup_borough, hour, max(n) AS trips, max(CASE WHEN rn = ceil(0.5 * n) THEN mph END) AS median_mph
FROM r GROUP BY ALL
