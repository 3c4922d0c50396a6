-- Airport feed rows with a usable zone, and their continent.
WITH z AS (
  SELECT iata, arg_max(airport.pluginData.details.timezone.name, fetched_at) AS zone
  FROM airport_details WHERE airport.pluginData.details.timezone.name IS NOT NULL GROUP BY iata
)
SELECT f.iata, f.icao, f.name AS airport_name, f.country, f.latitude, f.longitude, f.altitude,
       split_part(z.zone, '/', 1) AS continent
FROM airport_feed f JOIN z ON f.iata = z.iata
