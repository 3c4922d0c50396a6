-- Each flight's last position against every airport.
WITH p AS (
  SELECT * FROM flight_positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), a AS (
  SELECT DISTINCT icao, latitude, longitude FROM airport_feed
  WHERE icao IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
), f AS (
  SELECT flight_id, dest_icao FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), d AS (
  SELECT p.*, a.icao, 2 * 6371.0 * asin(least(1, sqrt(sin(radians(a.latitude - p.latitude) / 2) ** 2
    + cos(radians(p.latitude)) * cos(radians(a.latitude)) * sin(radians(a.longitude - p.longitude) / 2) ** 2))) AS km
  FROM p LEFT JOIN a ON true
)
SELECT flight_id, reported_at AS last_seen_at, altitude, icao AS nearest_icao, km AS distance_km, dest_icao AS planned_icao
FROM d LEFT JOIN f USING (flight_id)
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY km, icao) = 1
