-- First copy of every distinct (key, value) message.
WITH m AS (
  SELECT DISTINCT ON ("partition", "offset") * FROM flight_messages
  WHERE key IS NOT NULL AND value IS NOT NULL AND octet_length(value) > 0
)
SELECT "partition", "offset", make_timestamp(epoch_us("timestamp")) AS message_ts, decode(key) AS flight_id,
       decode(value) AS value_text
FROM m QUALIFY row_number() OVER (PARTITION BY key, value ORDER BY "partition", "offset") = 1
