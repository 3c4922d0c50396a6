-- Records where an absent field group inherits the previous document's values within a poll.
WITH l AS (
  SELECT DISTINCT ON (poll_id, seq) poll_id, seq, flight_id FROM flight_list
), d AS (
  SELECT DISTINCT ON (poll_id, seq) * FROM flight_details
), j AS (
  SELECT l.flight_id, d.* FROM l JOIN d ON l.poll_id = d.poll_id AND l.seq = d.seq
), g AS (
  SELECT poll_id, seq, flight_id, epoch_us(fetched_at) // 1000000 AS fetched_s,
         CASE WHEN airline IS NOT NULL AND airline.code IS NOT NULL THEN {'icao': airline.code.icao} END AS ga,
         CASE WHEN airport.origin IS NOT NULL THEN {'iata': airport.origin.code.iata, 'icao': airport.origin.code.icao,
              'label': airport.origin.timezone.offsetHours, 'off': airport.origin.timezone."offset"} END AS go,
         CASE WHEN airport.destination IS NOT NULL THEN {'iata': airport.destination.code.iata,
              'icao': airport.destination.code.icao} END AS gd,
         CASE WHEN "time"."real".departure <> 0 AND "time"."real".arrival <> 0
              THEN {'dep': "time"."real".departure, 'arr': "time"."real".arrival} END AS gt
  FROM j
), f AS (
  SELECT poll_id, seq, flight_id, fetched_s,
         last_value(ga IGNORE NULLS) OVER w AS ga, last_value(go IGNORE NULLS) OVER w AS go,
         last_value(gd IGNORE NULLS) OVER w AS gd, last_value(gt IGNORE NULLS) OVER w AS gt
  FROM g
  WINDOW w AS (PARTITION BY poll_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT poll_id, seq, flight_id, ga.icao AS airline_icao, go.iata AS origin_iata, go.icao AS origin_icao,
       gd.iata AS dest_iata, gd.icao AS dest_icao, fetched_s + go.off < gt.arr AS live,
       gt.dep AS departure_s, gt.arr AS arrival_s, go.label AS utc_offset_label, go.off AS utc_offset_s
FROM f
WHERE flight_id <> '' AND ga.icao <> '' AND go.iata <> '' AND gd.iata <> ''
