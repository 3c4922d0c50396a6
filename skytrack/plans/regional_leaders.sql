-- Per continent, the airline with the most active flights inside it.
WITH l AS (
  SELECT * FROM flight_days
  WHERE ingest_date IN (DATE ':day0', DATE ':day1')
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), a AS (
  SELECT * FROM l WHERE departure_s <= :as_of AND :as_of < arrival_s
), z AS (
  SELECT iata, arg_max(airport.pluginData.details.timezone.name, fetched_at) AS zone
  FROM airport_details WHERE airport.pluginData.details.timezone.name IS NOT NULL GROUP BY iata
), cs AS (
  SELECT DISTINCT f.icao, split_part(z.zone, '/', 1) AS continent FROM airport_feed f JOIN z ON f.iata = z.iata
), r AS (
  SELECT DISTINCT a.flight_id, a.airline_icao, o.continent
  FROM a JOIN cs o ON o.icao = a.origin_icao
         JOIN cs d ON d.icao = a.dest_icao AND d.continent = o.continent
), c AS (
  SELECT continent, airline_icao, count(DISTINCT flight_id) AS flight_count FROM r GROUP BY ALL
), t AS (
  SELECT * FROM c
  QUALIFY row_number() OVER (PARTITION BY continent ORDER BY flight_count DESC, airline_icao) = 1
)
SELECT continent,
       (SELECT min(name) FROM airline_feed f WHERE f.icao = t.airline_icao) AS airline_name,
       airline_icao, flight_count
FROM t ORDER BY continent
