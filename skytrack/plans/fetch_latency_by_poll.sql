-- Per poll: documents fetched and the delay between listing and fetching.
WITH l AS (SELECT DISTINCT poll_id, seq, listed_at FROM flight_list),
d AS (SELECT DISTINCT poll_id, seq, fetched_at FROM flight_details)
SELECT l.poll_id, count(*) AS documents,
       avg(epoch_us(fetched_at) - epoch_us(listed_at)) / 1e6 AS mean_latency_s,
       max(epoch_us(fetched_at) - epoch_us(listed_at)) / 1e6 AS max_latency_s
FROM l JOIN d ON l.poll_id = d.poll_id AND l.seq = d.seq GROUP BY l.poll_id
