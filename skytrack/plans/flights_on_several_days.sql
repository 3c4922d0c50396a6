-- Flights stored under more than one ingest day.
SELECT flight_id, count(DISTINCT ingest_date) AS day_count, min(ingest_date) AS first_date,
       max(ingest_date) AS last_date, count(DISTINCT seq) AS record_count
FROM flight_days GROUP BY flight_id HAVING count(DISTINCT ingest_date) > 1
