-- Same-continent pair counts per (continent, airline), by explicit pairing.
WITH w AS (
  SELECT * FROM flight_days
  WHERE ingest_date IN (DATE ':day0', DATE ':day1')
  QUALIFY row_number() OVER (PARTITION BY ingest_date, flight_id ORDER BY seq DESC) = 1
), z AS (
  SELECT iata, arg_max(airport.pluginData.details.timezone.name, fetched_at) AS zone
  FROM airport_details WHERE airport.pluginData.details.timezone.name IS NOT NULL GROUP BY iata
), ap AS (
  SELECT f.icao, split_part(z.zone, '/', 1) AS continent FROM airport_feed f JOIN z ON f.iata = z.iata
), o AS (
  SELECT w.flight_id, w.airline_icao, ap.continent FROM w JOIN ap ON w.origin_icao = ap.icao
), d AS (
  SELECT w.flight_id, ap.continent FROM w JOIN ap ON w.dest_icao = ap.icao
), c AS (
  SELECT o.continent, o.airline_icao, count(*) AS flight_count
  FROM o JOIN d ON o.flight_id = d.flight_id AND o.continent = d.continent
  GROUP BY o.continent, o.airline_icao
)
SELECT a.name AS airline_name, c.airline_icao, c.flight_count
FROM c LEFT JOIN airline_feed a ON a.icao = c.airline_icao
ORDER BY flight_count DESC, airline_icao, airline_name
