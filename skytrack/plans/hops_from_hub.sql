-- Fewest directed flights from the hub EHB1 to each reachable airport.
WITH RECURSIVE e AS (
  SELECT DISTINCT origin_icao AS a, dest_icao AS b FROM flight_days WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL
), v AS (
  SELECT origin_icao AS airport_icao FROM flight_days WHERE origin_icao IS NOT NULL
  UNION
  SELECT dest_icao FROM flight_days WHERE dest_icao IS NOT NULL
), r(node, hops) AS (
  SELECT airport_icao, 0 FROM v WHERE airport_icao = 'EHB1'
  UNION
  SELECT e.b, r.hops + 1 FROM r JOIN e ON e.a = r.node WHERE r.hops < (SELECT count(*) FROM v)
)
SELECT node AS airport_icao, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY node
