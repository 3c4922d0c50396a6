-- Airlines ranked by ongoing rows of the two-day window.
WITH w AS (
  SELECT * FROM flight_days
  WHERE ingest_date IN (DATE ':day0', DATE ':day1')
  QUALIFY row_number() OVER (PARTITION BY ingest_date, flight_id ORDER BY seq DESC) = 1
), c AS (
  SELECT airline_icao, count(*) AS flight_count FROM w
  WHERE live AND CAST(:as_of AS BIGINT) + utc_offset_s < arrival_s
  GROUP BY airline_icao
)
SELECT a.name AS airline_name, c.airline_icao, c.flight_count
FROM c LEFT JOIN airline_feed a ON a.icao = c.airline_icao
ORDER BY flight_count DESC, airline_icao, airline_name
