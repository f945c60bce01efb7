WITH a AS (
  SELECT location_id, borough, zone, service_zone,
    list_filter([
      CASE WHEN count(*) OVER (PARTITION BY location_id) > 1 THEN 'duplicate_id' END,
      CASE WHEN service_zone IS NULL THEN 'null_service_zone' END,
      CASE WHEN zone IS NULL THEN 'null_zone' END,
      CASE WHEN coalesce(regexp_matches(borough, '^\s|\s$'), false) OR coalesce(regexp_matches(zone, '^\s|\s$'), false) THEN 'untrimmed' END
    ], lambda x: x IS NOT NULL) AS issues
  FROM zones
)
SELECT * FROM a WHERE len(issues) > 0
