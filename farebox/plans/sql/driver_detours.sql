WITH judged AS (
  SELECT a.trip, a.driver_id, a.trip_distance, quantile_disc(b.trip_distance, 0.5) AS usual
  FROM log_trips a JOIN log_trips b
    ON a.PULocationID = b.PULocationID AND a.DOLocationID = b.DOLocationID AND a.driver_id <> b.driver_id
  GROUP BY a.trip, a.driver_id, a.trip_distance HAVING count(*) >= 5
)
SELECT driver_id, count(*) AS judged_trips, count(*) FILTER (trip_distance > 2 * usual) AS detours,
       CAST(100.0 * count(*) FILTER (trip_distance > 2 * usual) / count(*) AS DOUBLE) AS detour_pct,
       coalesce(sum(trip_distance - usual) FILTER (trip_distance > 2 * usual), 0.0) AS extra_miles
FROM judged WHERE usual > 0 GROUP BY driver_id
