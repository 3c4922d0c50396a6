-- Reports whose callsign differs from the flight's previous known one.
WITH p AS (
  SELECT DISTINCT ON (seq) * FROM flight_positions WHERE callsign IS NOT NULL
), s AS (
  SELECT flight_id, seq, make_timestamp(epoch_us(reported_at)) AS changed_at,
         lag(callsign) OVER (PARTITION BY flight_id ORDER BY seq) AS old_callsign, callsign AS new_callsign FROM p
)
SELECT * FROM s WHERE old_callsign <> new_callsign
