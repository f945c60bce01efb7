WITH RECURSIVE served AS (
  SELECT * FROM log_trips
  WHERE PULocationID IN (SELECT location_id FROM zones) AND DOLocationID IN (SELECT location_id FROM zones)
), pickups AS (
  SELECT PULocationID AS reached, count(*) AS n FROM served GROUP BY PULocationID
), reach AS (
  SELECT PULocationID AS zone, PULocationID AS reached FROM served
  UNION
  SELECT PULocationID, DOLocationID FROM served GROUP BY PULocationID, DOLocationID
  HAVING quantile_disc(date_diff('second', pickup_ts, dropoff_ts), 0.5) <= 600
), areas AS (
  SELECT zone, list(reached) AS area FROM reach GROUP BY zone
), chosen AS (
  SELECT 0 AS rank, CAST(NULL AS BIGINT) AS zone, CAST(0 AS BIGINT) AS added, CAST([] AS BIGINT[]) AS covered
  UNION ALL
  SELECT rank + 1, zone, added, list_concat(covered, area) FROM (
    SELECT c.rank, c.covered, r.zone, CAST(sum(p.n) AS BIGINT) AS added,
           row_number() OVER (ORDER BY sum(p.n) DESC, r.zone) AS place
    FROM chosen c JOIN reach r ON NOT list_contains(c.covered, r.reached) JOIN pickups p ON p.reached = r.reached
    WHERE c.rank < 10 GROUP BY c.rank, c.covered, r.zone
  ) best JOIN areas USING (zone) WHERE place = 1
)
SELECT rank, zone AS location_id, added AS added_pickups,
       CAST(100.0 * sum(added) OVER (ORDER BY rank) / (SELECT sum(n) FROM pickups) AS DOUBLE) AS reached_pct
FROM chosen WHERE rank > 0
