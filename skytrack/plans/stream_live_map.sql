-- Latest position of every flight, with the route its latest accepted message gives.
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
), l AS (
  SELECT * FROM a WHERE accepted
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY "offset" DESC, "partition" DESC) = 1
), s AS (
  SELECT * FROM flight_positions WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
)
SELECT s.flight_id, latitude, longitude, altitude, make_timestamp(epoch_us(reported_at)) AS reported_at,
       airline_icao, origin_icao, dest_icao
FROM s LEFT JOIN l USING (flight_id)
