-- Every ongoing row of the two-day window, longest first.
WITH w AS (
  SELECT * FROM flight_days
  WHERE ingest_date IN (DATE ':day0', DATE ':day1')
  QUALIFY row_number() OVER (PARTITION BY ingest_date, flight_id ORDER BY seq DESC) = 1
), o AS (
  SELECT flight_id, arrival_s - departure_s AS d FROM w
  WHERE live AND CAST(:as_of AS BIGINT) + utc_offset_s < arrival_s
)
SELECT flight_id,
       CAST(floor(d / 3600) AS BIGINT) AS duration_hours,
       CAST(floor((d % 3600) / 60) AS BIGINT) AS duration_minutes,
       CAST((d % 3600) % 60 AS BIGINT) AS duration_seconds
FROM o ORDER BY d DESC NULLS LAST, flight_id
