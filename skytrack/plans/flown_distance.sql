-- Way along each flight's reports, and from the first to the last.
WITH p AS (
  SELECT DISTINCT ON (seq) * FROM flight_positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), s AS (
  SELECT *, lag(struct_pack(latitude, longitude)) OVER (PARTITION BY flight_id ORDER BY seq) AS l FROM p
), f AS (
  SELECT flight_id, count(*) AS reports,
         coalesce(sum(CASE WHEN l IS NOT NULL THEN 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(s.latitude - l.latitude) / 2), 2) + cos(radians(l.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(s.longitude - l.longitude) / 2), 2)))) END), 0) AS flown_km,
         arg_min(struct_pack(latitude, longitude), seq) AS a, arg_max(struct_pack(latitude, longitude), seq) AS b
  FROM s GROUP BY flight_id
)
SELECT flight_id, reports, flown_km, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS direct_km FROM f WHERE reports > 1
