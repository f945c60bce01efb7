WITH c AS (
  SELECT taxi_type, CAST(CASE WHEN trip_distance >= 30 THEN 30 ELSE floor(trip_distance) END AS INTEGER) AS bucket,
         count(*) AS trips
  FROM clean_trips GROUP BY ALL
)
SELECT *, 100.0 * trips / sum(trips) OVER (PARTITION BY taxi_type) AS share_pct FROM c
