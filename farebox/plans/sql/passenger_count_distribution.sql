WITH c AS (SELECT taxi_type, passenger_count, count(*) AS trips FROM clean_trips GROUP BY ALL)
SELECT *, 100.0 * trips / sum(trips) OVER (PARTITION BY taxi_type) AS share_pct FROM c
