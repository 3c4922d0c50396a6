-- The twenty routes with the longest great-circle distance.
WITH l AS (
  SELECT * FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), c AS (
  SELECT icao, avg(latitude) AS lat, avg(longitude) AS lon FROM airport_feed
  WHERE icao IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY icao
), r AS (
  SELECT origin_icao, dest_icao, count(*) AS flight_count FROM l
  WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL GROUP BY ALL
)
SELECT r.origin_icao, r.dest_icao,
       2 * 6371.0 * asin(sqrt(pow(sin(radians(d.lat - o.lat) / 2), 2)
         + cos(radians(o.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - o.lon) / 2), 2))) AS distance_km,
       r.flight_count
FROM r JOIN c o ON o.icao = r.origin_icao JOIN c d ON d.icao = r.dest_icao
ORDER BY distance_km DESC, origin_icao, dest_icao LIMIT 20
