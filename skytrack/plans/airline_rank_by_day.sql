-- Dense rank of airlines within each ingest day by distinct flights.
WITH c AS (
  SELECT ingest_date, airline_icao, count(DISTINCT flight_id) AS flight_count FROM flight_days GROUP BY ALL
)
SELECT *, CAST(dense_rank() OVER (PARTITION BY ingest_date ORDER BY flight_count DESC) AS INTEGER) AS rank FROM c
