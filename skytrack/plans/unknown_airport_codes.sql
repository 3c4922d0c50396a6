-- ICAO codes of stored records unknown to the airport list, by role.
WITH r AS (SELECT DISTINCT * FROM flight_days), u AS (
  SELECT flight_id, origin_icao AS code, 1 AS o, 0 AS d FROM r WHERE origin_icao IS NOT NULL
  UNION ALL
  SELECT flight_id, dest_icao, 0, 1 FROM r WHERE dest_icao IS NOT NULL
)
SELECT code AS airport_icao, CAST(sum(o) AS BIGINT) AS as_origin, CAST(sum(d) AS BIGINT) AS as_destination,
       count(DISTINCT flight_id) AS flight_count
FROM u WHERE code NOT IN (SELECT icao FROM airport_feed WHERE icao IS NOT NULL) GROUP BY ALL
