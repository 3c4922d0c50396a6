-- One label per airline and airport code: the documents' most frequent one, else the lists' smallest.
WITH d AS (SELECT DISTINCT * FROM flight_details), said AS (
  SELECT 'airline' AS kind, airline.code.icao AS icao, airline.name AS label FROM d
  UNION ALL SELECT 'airport', airport.origin.code.icao, split_part(airport.origin.timezone.name, '/', 1) FROM d
  UNION ALL SELECT 'airport', airport.destination.code.icao, split_part(airport.destination.timezone.name, '/', 1) FROM d
), listed AS (
  SELECT 'airline' AS kind, icao, name AS label FROM airline_feed
  UNION ALL
  SELECT 'airport', f.icao, split_part(a.airport.pluginData.details.timezone.name, '/', 1)
  FROM airport_feed f LEFT JOIN airport_details a ON f.iata = a.iata
), codes AS (
  SELECT kind, icao FROM said WHERE icao <> '' UNION SELECT kind, icao FROM listed WHERE icao <> ''
), top AS (
  SELECT * FROM (SELECT kind, icao, label, count(*) AS n FROM said WHERE label <> '' GROUP BY kind, icao, label)
  QUALIFY row_number() OVER (PARTITION BY kind, icao ORDER BY n DESC, label) = 1
), least_listed AS (
  SELECT kind, icao, min(label) AS label FROM listed WHERE label <> '' GROUP BY kind, icao
)
SELECT kind, icao, coalesce(top.label, least_listed.label) AS label
FROM codes LEFT JOIN top USING (kind, icao) LEFT JOIN least_listed USING (kind, icao)
