-- Feed rows the airport refresh drops, with the reason.
WITH s AS (
  SELECT iata, count(*) AS attempts,
         bool_or(airport IS NOT NULL) AS any_document,
         bool_or(airport.pluginData.details.timezone.name IS NOT NULL) AS any_zone
  FROM airport_details GROUP BY iata
), r AS (
  SELECT f.iata, f.icao, f.name AS airport_name,
         CASE WHEN f.iata IS NULL THEN 'no_iata'
              WHEN NOT coalesce(s.any_document, false) THEN 'lookup_failed'
              WHEN NOT s.any_zone THEN 'no_zone' END AS reason,
         coalesce(s.attempts, 0) AS attempts
  FROM airport_feed f LEFT JOIN s ON f.iata = s.iata
)
SELECT * FROM r WHERE reason IS NOT NULL
