SELECT *, epoch(pickup_ts - dropoff_ts) / 60.0 AS minutes_back FROM clean_trips WHERE dropoff_ts < pickup_ts
