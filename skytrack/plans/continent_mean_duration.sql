-- Mean duration per continent touched, over distinct (flight, continent, duration).
WITH w AS (
  SELECT * FROM flight_days
  WHERE ingest_date IN (DATE ':day0', DATE ':day1')
  QUALIFY row_number() OVER (PARTITION BY ingest_date, flight_id ORDER BY seq DESC) = 1
), z AS (
  SELECT iata, arg_max(airport.pluginData.details.timezone.name, fetched_at) AS zone
  FROM airport_details WHERE airport.pluginData.details.timezone.name IS NOT NULL GROUP BY iata
), ap AS (
  SELECT f.icao, split_part(z.zone, '/', 1) AS continent FROM airport_feed f JOIN z ON f.iata = z.iata
), e AS (
  SELECT flight_id, origin_icao AS icao, arrival_s - departure_s AS d FROM w
  UNION ALL
  SELECT flight_id, dest_icao AS icao, arrival_s - departure_s AS d FROM w
), t AS (
  SELECT DISTINCT e.flight_id, ap.continent, e.d FROM e LEFT JOIN ap ON ap.icao = e.icao
)
SELECT continent, avg(d) / 3600.0 AS mean_duration_hours
FROM t GROUP BY continent
ORDER BY mean_duration_hours DESC NULLS LAST, continent NULLS LAST
