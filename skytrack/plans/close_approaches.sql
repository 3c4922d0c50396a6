-- All pairs of a poll's reports, compared one by one.
WITH p AS (
  SELECT DISTINCT ON (seq) * FROM flight_positions
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND altitude IS NOT NULL
), d AS (
  SELECT a.poll_id, a.seq AS seq_a, b.seq AS seq_b, a.flight_id AS flight_a, b.flight_id AS flight_b,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km,
         abs(a.altitude - b.altitude) AS altitude_gap_ft
  FROM p a JOIN p b ON a.poll_id = b.poll_id AND a.flight_id < b.flight_id
)
SELECT * FROM d WHERE distance_km < 9.26 AND altitude_gap_ft < 1000
