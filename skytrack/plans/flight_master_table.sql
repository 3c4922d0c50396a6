-- One repaired record per flight, each field from the latest message that has it.
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") * FROM flight_messages
), t AS (
  SELECT *, decode(value) AS txt FROM m
), j AS (
  SELECT *, CASE WHEN txt <> '' AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS js FROM t
), p AS (
  SELECT "offset"::HUGEINT * 1000000 + "partition" AS o, nullif(trim(js->>'id_flight', ' '), '') AS flight_id,
         upper(nullif(trim(js->>'airline_icao', ' '), '')) AS airline_icao,
         upper(nullif(trim(js->>'aeroport_origin_iata', ' '), '')) AS origin_iata, upper(nullif(trim(js->>'aeroport_origin_icao', ' '), '')) AS origin_icao,
         upper(nullif(trim(js->>'aeroport_destination_iata', ' '), '')) AS dest_iata, upper(nullif(trim(js->>'aeroport_destination_icao', ' '), '')) AS dest_icao,
         CASE WHEN regexp_full_match(trim(js->>'departure', ' '), '-?[0-9]+') THEN TRY_CAST(trim(js->>'departure', ' ') AS BIGINT) END AS d, CASE WHEN regexp_full_match(trim(js->>'arrival', ' '), '-?[0-9]+') THEN TRY_CAST(trim(js->>'arrival', ' ') AS BIGINT) END AS r, CASE WHEN regexp_full_match(trim(js->>'offset', ' '), '-?[0-9]+') THEN TRY_CAST(trim(js->>'offset', ' ') AS INTEGER) END AS utc_offset_s
  FROM j WHERE js IS NOT NULL
), f AS (
  SELECT *, CASE WHEN r IS NOT NULL THEN CASE WHEN d >= 4102444800 THEN d // 1000 ELSE d END END AS departure_s,
         CASE WHEN d IS NOT NULL THEN CASE WHEN r >= 4102444800 THEN r // 1000 ELSE r END END AS arrival_s
  FROM p WHERE flight_id IS NOT NULL
), g AS (
  SELECT flight_id, arg_max(airline_icao, o) FILTER (airline_icao IS NOT NULL) AS airline_icao, arg_max(origin_iata, o) FILTER (origin_iata IS NOT NULL) AS origin_iata, arg_max(origin_icao, o) FILTER (origin_icao IS NOT NULL) AS origin_icao,
         arg_max(dest_iata, o) FILTER (dest_iata IS NOT NULL) AS dest_iata, arg_max(dest_icao, o) FILTER (dest_icao IS NOT NULL) AS dest_icao,
         arg_max(departure_s, o) FILTER (departure_s IS NOT NULL) AS departure_s, arg_max(arrival_s, o) FILTER (arrival_s IS NOT NULL) AS arrival_s, arg_max(utc_offset_s, o) FILTER (utc_offset_s IS NOT NULL) AS utc_offset_s
  FROM f GROUP BY flight_id
)
SELECT * FROM g WHERE airline_icao IS NOT NULL AND origin_iata IS NOT NULL AND dest_iata IS NOT NULL
