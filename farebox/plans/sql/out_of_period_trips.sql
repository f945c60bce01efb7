SELECT * FROM clean_trips WHERE year(pickup_ts) <> 2023
