-- Real against estimated arrival, from each flight's latest detail document.
WITH l AS (
  SELECT DISTINCT ON (poll_id, seq) poll_id, seq, flight_id FROM flight_list
), d AS (
  SELECT DISTINCT ON (poll_id, seq) * FROM flight_details
), j AS (
  SELECT l.flight_id, l.seq, d.airline.code.icao AS airline_icao,
         d."time"."real".arrival AS real_s, d."time".estimated.arrival AS estimated_s
  FROM l JOIN d ON l.poll_id = d.poll_id AND l.seq = d.seq
  QUALIFY row_number() OVER (PARTITION BY l.flight_id ORDER BY l.seq DESC) = 1
), k AS (
  SELECT airline_icao, real_s - estimated_s AS delay FROM j
  WHERE real_s IS NOT NULL AND estimated_s IS NOT NULL AND real_s <> 0 AND estimated_s <> 0
)
SELECT airline_icao, count(*) AS flights, avg(delay) AS mean_delay_s,
       count(CASE WHEN delay > 900 THEN 1 END) / count(*) AS late_share
FROM k GROUP BY airline_icao
