-- Connected components of the undirected route network, by transitive closure.
WITH RECURSIVE e AS (
  SELECT DISTINCT origin_icao AS a, dest_icao AS b FROM flight_days WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL
  UNION
  SELECT DISTINCT dest_icao, origin_icao FROM flight_days WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL
), v AS (
  SELECT origin_icao AS airport_icao FROM flight_days WHERE origin_icao IS NOT NULL
  UNION
  SELECT dest_icao FROM flight_days WHERE dest_icao IS NOT NULL
), r(src, dst) AS (
  SELECT airport_icao, airport_icao FROM v
  UNION
  SELECT r.src, e.b FROM r JOIN e ON r.dst = e.a
)
SELECT src AS airport_icao, min(dst) AS component_icao, count(*) AS component_size FROM r GROUP BY src
