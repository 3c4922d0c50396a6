-- Least-squares fit of duration in hours on great-circle distance in km.
WITH l AS (
  SELECT * FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), c AS (
  SELECT icao, avg(latitude) AS lat, avg(longitude) AS lon FROM airport_feed
  WHERE icao IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY icao
), p AS (
  SELECT 2 * 6371.0 * asin(sqrt(pow(sin(radians(d.lat - o.lat) / 2), 2)
           + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2))) AS x,
         (l.arrival_s - l.departure_s) / 3600.0 AS y
  FROM l JOIN c o ON o.icao = l.origin_icao JOIN c d ON d.icao = l.dest_icao
  WHERE l.arrival_s - l.departure_s > 0 AND l.arrival_s - l.departure_s < 86400
)
SELECT count(*) AS n, regr_intercept(y, x) AS intercept_hours, regr_slope(y, x) AS slope_hours_per_km,
       regr_r2(y, x) AS r2
FROM p
