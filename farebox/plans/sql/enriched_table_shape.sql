SELECT taxi_type, count(*) AS n_rows, CAST(14 AS INTEGER) AS n_columns FROM enriched_trips GROUP BY ALL
