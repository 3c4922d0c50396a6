-- Per poll: listed flights, with a document, and complete enough to publish.
WITH l AS (SELECT DISTINCT poll_id, seq, listed_at FROM flight_list), d AS (
  SELECT DISTINCT poll_id, seq,
         coalesce(airline.code.icao <> '' AND airport.origin.code.iata <> '' AND airport.destination.code.iata <> '', false) AS ok
  FROM flight_details
)
SELECT l.poll_id, count(DISTINCT l.seq) AS listed, count(DISTINCT d.seq) AS with_details,
       count(DISTINCT CASE WHEN d.ok THEN d.seq END) AS complete,
       min(listed_at) AS first_listed_at, max(listed_at) AS last_listed_at
FROM l LEFT JOIN d ON d.poll_id = l.poll_id AND d.seq = l.seq GROUP BY l.poll_id
