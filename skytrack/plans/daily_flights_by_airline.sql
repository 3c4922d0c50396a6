-- Distinct flights and records per ingest day and airline.
SELECT ingest_date, airline_icao, count(DISTINCT flight_id) AS flight_count, count(DISTINCT seq) AS record_count
FROM flight_days GROUP BY ALL
