-- Messages created more than an hour before the newest earlier message of their partition.
WITH m AS (SELECT DISTINCT ON ("partition", "offset") * FROM flight_messages), p AS (
  SELECT "partition", "offset", "timestamp",
         max(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_us
  FROM m
)
SELECT "partition", "offset", "timestamp" AS message_ts, (prev_us - epoch_us("timestamp")) / 1e6 AS lateness_s
FROM p WHERE (prev_us - epoch_us("timestamp")) / 1e6 > 3600
