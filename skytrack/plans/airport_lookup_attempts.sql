-- Airports per lookup outcome and number of attempts.
WITH s AS (
  SELECT iata, count(*) AS attempts,
         bool_or(airport IS NOT NULL) AS any_document,
         bool_or(airport.pluginData.details.timezone.name IS NOT NULL) AS any_zone
  FROM airport_details GROUP BY iata
)
SELECT CASE WHEN any_zone THEN 'ok' WHEN any_document THEN 'no_zone' ELSE 'failed' END AS outcome,
       attempts, count(*) AS airports
FROM s GROUP BY ALL
