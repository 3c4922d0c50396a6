-- Distinct flights per origin continent and airline, with subtotals and total.
WITH l AS (
  SELECT * FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), z AS (
  SELECT iata, arg_max(airport.pluginData.details.timezone.name, fetched_at) AS zone
  FROM airport_details WHERE airport.pluginData.details.timezone.name IS NOT NULL GROUP BY iata
), cs AS (
  SELECT DISTINCT f.icao, split_part(z.zone, '/', 1) AS continent FROM airport_feed f JOIN z ON f.iata = z.iata
  WHERE f.icao IS NOT NULL
), r AS (
  SELECT l.flight_id, l.airline_icao, cs.continent FROM l LEFT JOIN cs ON cs.icao = l.origin_icao
)
SELECT 'detail' AS level, continent, airline_icao, count(DISTINCT flight_id) AS flight_count FROM r GROUP BY continent, airline_icao
UNION ALL
SELECT 'continent', continent, NULL, count(DISTINCT flight_id) FROM r GROUP BY continent
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT flight_id) FROM r
