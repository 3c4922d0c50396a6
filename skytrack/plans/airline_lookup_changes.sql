-- Listings of a designator that only one of two refreshes has.
WITH b AS (SELECT DISTINCT icao, name, code FROM airline_feed WHERE icao IS NOT NULL),
     a AS (SELECT DISTINCT icao, name, code FROM airline_feed_next WHERE icao IS NOT NULL),
     c AS (
  SELECT icao, 'removed' AS change, name, code FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
  UNION ALL
  SELECT icao, 'added', name, code FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
)
SELECT icao AS airline_icao, change, name AS airline_name, code AS airline_code FROM c
WHERE icao IN (SELECT icao FROM a) AND icao IN (SELECT icao FROM b)
