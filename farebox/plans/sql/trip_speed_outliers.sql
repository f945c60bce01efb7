WITH t AS (SELECT *, epoch(dropoff_ts - pickup_ts) / 60.0 AS duration_minutes FROM clean_trips)
SELECT *, trip_distance / (duration_minutes / 60.0) AS mph FROM t
WHERE duration_minutes > 0 AND trip_distance / (duration_minutes / 60.0) > 80
