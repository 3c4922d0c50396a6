-- The airline with the most flights airborne at as_of (latest row per flight).
WITH l AS (
  SELECT * FROM flight_days
  WHERE ingest_date IN (DATE ':day0', DATE ':day1')
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), c AS (
  SELECT airline_icao, count(*) AS flight_count FROM l
  WHERE departure_s <= :as_of AND :as_of < arrival_s
  GROUP BY airline_icao ORDER BY flight_count DESC, airline_icao LIMIT 1
)
SELECT (SELECT min(name) FROM airline_feed f WHERE f.icao = c.airline_icao) AS airline_name,
       airline_icao, flight_count
FROM c
