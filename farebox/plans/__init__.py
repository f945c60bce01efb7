"""Jobs: each function takes a Spark session and the folder holding the raw
tables (``yellow_trips``, ``green_trips``, ``taxi_zones`` as Parquet) and
returns the job's result as a DataFrame."""
