-- Silences of over 30 minutes that began at least as long before the flight's expected arrival.
WITH t AS (
  SELECT "partition", "offset", decode(value) AS txt FROM flight_messages
), j AS (
  SELECT *, CASE WHEN txt <> '' AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS js FROM t
), m AS (
  SELECT "partition", "offset", js->>'id_flight' AS flight_id,
         CASE WHEN json_type(js, '$.arrival') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(js->>'arrival' AS BIGINT) END AS arrival_s
  FROM j
), a AS (
  SELECT flight_id, arrival_s FROM m WHERE arrival_s < 4102444800
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY "offset" DESC, "partition" DESC) = 1
), p AS (
  SELECT DISTINCT flight_id, seq, reported_at, latitude, longitude, altitude FROM flight_positions
), n AS (
  SELECT *, lead(reported_at) OVER (PARTITION BY flight_id ORDER BY reported_at, seq) AS found_at, max(reported_at) OVER () AS now FROM p
)
SELECT flight_id, reported_at AS lost_at, latitude, longitude, altitude, found_at, arrival_s
FROM n JOIN a USING (flight_id)
WHERE epoch_us(coalesce(found_at, now)) - epoch_us(reported_at) > 1800000000
  AND epoch_us(reported_at) + 1800000000 < arrival_s * 1000000
