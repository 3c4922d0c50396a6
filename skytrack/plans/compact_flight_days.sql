-- The latest row per (ingest_date, flight_id).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ingest_date, flight_id ORDER BY seq DESC) AS rn FROM flight_days
) WHERE rn = 1
