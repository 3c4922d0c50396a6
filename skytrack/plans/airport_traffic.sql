-- Departures and arrivals per airport and UTC day.
WITH l AS (
  SELECT * FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), v AS (SELECT * FROM l WHERE departure_s IS NOT NULL AND arrival_s IS NOT NULL AND arrival_s < 4102444800), e AS (
  SELECT origin_icao AS airport_icao, DATE '1970-01-01' + CAST(departure_s // 86400 AS INTEGER) AS day, 1 AS d, 0 AS a
  FROM v WHERE origin_icao IS NOT NULL
  UNION ALL
  SELECT dest_icao, DATE '1970-01-01' + CAST(arrival_s // 86400 AS INTEGER), 0, 1 FROM v WHERE dest_icao IS NOT NULL
)
SELECT airport_icao, day, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals FROM e GROUP BY ALL
