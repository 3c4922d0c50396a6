-- ICAO codes on more than one row of a lookup list.
SELECT 'airline' AS dimension, icao AS code, count(*) AS row_count,
       count(DISTINCT (name, code, icao)) AS distinct_rows
FROM airline_feed WHERE icao IS NOT NULL GROUP BY icao HAVING count(*) > 1
UNION ALL
SELECT 'airport', icao, count(*),
       count(DISTINCT (iata, icao, name, country, latitude, longitude, altitude))
FROM airport_feed WHERE icao IS NOT NULL GROUP BY icao HAVING count(*) > 1
