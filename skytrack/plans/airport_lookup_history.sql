-- Versions of the airport lookup's rows over two refreshes.
WITH r AS (
  SELECT iata, icao, name AS airport_name, country, latitude, longitude, altitude, 1 AS refresh FROM airport_feed
  UNION ALL
  SELECT iata, icao, name, country, latitude, longitude, altitude, 2 FROM airport_feed_next
)
SELECT iata, icao, airport_name, country, latitude, longitude, altitude,
       CASE WHEN min(refresh) = 1 THEN DATE '2026-05-03' ELSE DATE '2026-05-10' END AS valid_from,
       CASE WHEN max(refresh) = 1 THEN DATE '2026-05-10' END AS valid_to
FROM r GROUP BY iata, icao, airport_name, country, latitude, longitude, altitude
