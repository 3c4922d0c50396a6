-- Time from the first report within 74.08 km of the destination, after the last one outside, to the landing.
WITH f AS (
  SELECT flight_id, dest_icao, arrival_s FROM flight_days
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), a AS (
  SELECT icao, radians(avg(latitude)) AS la, radians(avg(longitude)) AS lo FROM airport_feed
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY icao
), p AS (
  SELECT DISTINCT flight_id, seq, reported_at, radians(latitude) AS la, radians(longitude) AS lo FROM flight_positions
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), j AS (
  SELECT p.flight_id, p.seq, p.reported_at, f.dest_icao, f.arrival_s, 2 * 6371.0 * asin(least(1, sqrt(
    sin((a.la - p.la) / 2) ** 2 + cos(p.la) * cos(a.la) * sin((a.lo - p.lo) / 2) ** 2))) <= 74.08 AS near
  FROM p JOIN f USING (flight_id) JOIN a ON a.icao = f.dest_icao WHERE f.arrival_s < 4102444800
), w AS (
  SELECT *, max(CASE WHEN NOT near THEN seq END) OVER (PARTITION BY flight_id) AS away FROM j
), b AS (
  SELECT * FROM w WHERE seq > away QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq) = 1
)
SELECT dest_icao AS airport_icao, count(*) AS flights, avg(arrival_s - epoch_us(reported_at) / 1e6) AS mean_approach_s
FROM b GROUP BY dest_icao
