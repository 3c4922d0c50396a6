-- Distinct flights per (origin continent, destination continent).
WITH l AS (
  SELECT * FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), z AS (
  SELECT iata, arg_max(airport.pluginData.details.timezone.name, fetched_at) AS zone
  FROM airport_details WHERE airport.pluginData.details.timezone.name IS NOT NULL GROUP BY iata
), cs AS (
  SELECT DISTINCT f.icao, split_part(z.zone, '/', 1) AS continent FROM airport_feed f JOIN z ON f.iata = z.iata
  WHERE f.icao IS NOT NULL
), p AS (
  SELECT DISTINCT l.flight_id, o.continent AS origin_continent, d.continent AS dest_continent
  FROM l LEFT JOIN cs o ON o.icao = l.origin_icao LEFT JOIN cs d ON d.icao = l.dest_icao
)
SELECT origin_continent, dest_continent, count(*) AS flight_count FROM p GROUP BY ALL
