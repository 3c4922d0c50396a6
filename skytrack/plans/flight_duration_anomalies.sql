-- Flights far from their route's median duration.
WITH l AS (
  SELECT * FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), k AS (
  SELECT flight_id, origin_icao, dest_icao, arrival_s - departure_s AS duration_s FROM l
  WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL AND departure_s IS NOT NULL AND arrival_s IS NOT NULL AND arrival_s < 4102444800
), s AS (
  SELECT origin_icao, dest_icao, count(*) AS n, median(duration_s)::DOUBLE AS route_median_s FROM k GROUP BY ALL
)
SELECT k.flight_id, k.origin_icao, k.dest_icao, k.duration_s, s.route_median_s
FROM k JOIN s ON k.origin_icao = s.origin_icao AND k.dest_icao = s.dest_icao
WHERE s.n >= 5 AND abs(k.duration_s - s.route_median_s) > 0.5 * s.route_median_s
