-- Per UTC day: flights published, stored, and found on one side only.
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
), pub AS (
  SELECT DISTINCT DATE '1970-01-01' + CAST((epoch_us("timestamp") // 1000000) // 86400 AS INTEGER) AS day, flight_id FROM a WHERE accepted
), st AS (
  SELECT DISTINCT ingest_date AS day, flight_id FROM flight_days
), both_sides AS (
  SELECT coalesce(pub.day, st.day) AS day, pub.flight_id AS p, st.flight_id AS s
  FROM pub FULL OUTER JOIN st ON pub.day = st.day AND pub.flight_id = st.flight_id
)
SELECT day, count(p) AS published, count(s) AS stored, count(CASE WHEN s IS NULL THEN 1 END) AS missing,
       count(CASE WHEN p IS NULL THEN 1 END) AS unexpected
FROM both_sides GROUP BY day
