-- The store an end-to-end producer and ingest run builds.
WITH l AS (
  SELECT DISTINCT ON (poll_id, seq) poll_id, seq, flight_id FROM flight_list
), d AS (
  SELECT DISTINCT ON (poll_id, seq) * FROM flight_details
), j AS (
  SELECT l.flight_id, d.* FROM l JOIN d ON l.poll_id = d.poll_id AND l.seq = d.seq
), g AS (
  SELECT poll_id, seq, flight_id, epoch_us(fetched_at) // 1000000 AS fetched_s,
         airline.code.icao AS airline_icao,
         airport.origin.code.iata AS origin_iata, airport.origin.code.icao AS origin_icao,
         airport.destination.code.iata AS dest_iata, airport.destination.code.icao AS dest_icao,
         CASE WHEN "time"."real".departure <> 0 AND "time"."real".arrival <> 0 THEN "time"."real".departure END AS departure_s,
         CASE WHEN "time"."real".departure <> 0 AND "time"."real".arrival <> 0 THEN "time"."real".arrival END AS arrival_s,
         airport.origin.timezone.offsetHours AS utc_offset_label, airport.origin.timezone."offset" AS utc_offset_s
  FROM j
), rec AS (
  SELECT poll_id, seq, flight_id, airline_icao, origin_iata, origin_icao, dest_iata, dest_icao,
         fetched_s + utc_offset_s < arrival_s AS live, departure_s, arrival_s, utc_offset_label, utc_offset_s, fetched_s
  FROM g
  WHERE flight_id <> '' AND airline_icao <> '' AND origin_iata <> '' AND dest_iata <> ''
), s AS (
  SELECT *, DATE '1970-01-01' + CAST(fetched_s // 86400 AS INTEGER) AS ingest_date FROM rec
  QUALIFY row_number() OVER (PARTITION BY DATE '1970-01-01' + CAST(fetched_s // 86400 AS INTEGER), flight_id ORDER BY seq DESC) = 1
)
SELECT flight_id, airline_icao, origin_iata, origin_icao, dest_iata, dest_icao, live, departure_s, arrival_s,
       utc_offset_label, utc_offset_s, seq, fetched_s AS ingest_s, ingest_date,
       CAST(year(ingest_date) AS INTEGER) AS year, CAST(month(ingest_date) AS INTEGER) AS month,
       CAST(day(ingest_date) AS INTEGER) AS day
FROM s
