-- Per flight key, messages repeating an earlier message's value.
WITH m AS (SELECT DISTINCT ON ("partition", "offset") * FROM flight_messages
           WHERE key IS NOT NULL AND value IS NOT NULL AND octet_length(value) > 0)
SELECT decode(key) AS flight_id, count(*) AS message_count, count(DISTINCT value) AS distinct_values,
       count(*) - count(DISTINCT value) AS resent
FROM m GROUP BY key HAVING count(*) > count(DISTINCT value)
