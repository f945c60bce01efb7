SELECT * FROM clean_trips_truncated
