-- Every accepted message as a store row.
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") * FROM flight_messages
), t AS (
  SELECT *, decode(value) AS txt FROM m
), j AS (
  SELECT *, CASE WHEN txt <> '' AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS js FROM t
), p AS (
  SELECT "partition", "offset", "timestamp", key, value, txt, js,
         js->>'id_flight' AS flight_id,
         js->>'airline_icao' AS airline_icao,
         js->>'aeroport_origin_iata' AS origin_iata,
         js->>'aeroport_origin_icao' AS origin_icao,
         js->>'aeroport_destination_iata' AS dest_iata,
         js->>'aeroport_destination_icao' AS dest_icao,
         CASE WHEN json_type(js, '$.live') = 'BOOLEAN' THEN (js->>'live')::BOOLEAN END AS live,
         CASE WHEN json_type(js, '$.departure') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js->>'departure' AS BIGINT) END AS departure_s,
         CASE WHEN json_type(js, '$.arrival') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js->>'arrival' AS BIGINT) END AS arrival_s,
         js->>'offsetHours' AS utc_offset_label,
         CASE WHEN json_type(js, '$.offset') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js->>'offset' AS INTEGER) END AS utc_offset_s
  FROM j
), a AS (
  SELECT *, coalesce(flight_id <> '' AND airline_icao <> '' AND origin_iata <> '' AND dest_iata <> '', false) AS accepted FROM p
), s AS (
  SELECT flight_id, airline_icao, origin_iata, origin_icao, dest_iata, dest_icao, live, departure_s, arrival_s,
         utc_offset_label, utc_offset_s, "offset" AS seq, epoch_us("timestamp") // 1000000 AS ingest_s,
         "partition" AS part
  FROM a WHERE accepted
), r AS (
  SELECT *, DATE '1970-01-01' + CAST(ingest_s // 86400 AS INTEGER) AS ingest_date FROM s
)
SELECT flight_id, airline_icao, origin_iata, origin_icao, dest_iata, dest_icao, live, departure_s, arrival_s,
       utc_offset_label, utc_offset_s, seq, ingest_s, ingest_date,
       CAST(year(ingest_date) AS INTEGER) AS year, CAST(month(ingest_date) AS INTEGER) AS month,
       CAST(day(ingest_date) AS INTEGER) AS day
FROM r
