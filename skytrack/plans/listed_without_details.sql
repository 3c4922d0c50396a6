-- Listed flights without a landed detail document.
SELECT DISTINCT poll_id, seq, flight_id, listed_at FROM flight_list l
WHERE NOT EXISTS (SELECT 1 FROM flight_details d WHERE d.poll_id = l.poll_id AND d.seq = l.seq)
