-- The active flight with the longest duration.
WITH l AS (
  SELECT * FROM flight_days
  WHERE ingest_date IN (DATE ':day0', DATE ':day1')
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), a AS (
  SELECT flight_id, arrival_s - departure_s AS d FROM l
  WHERE departure_s <= :as_of AND :as_of < arrival_s
  ORDER BY d DESC, flight_id LIMIT 1
)
SELECT flight_id,
       CAST(floor(d / 3600) AS BIGINT) AS duration_hours,
       CAST(floor((d % 3600) / 60) AS BIGINT) AS duration_minutes,
       CAST(d % 60 AS BIGINT) AS duration_seconds
FROM a
