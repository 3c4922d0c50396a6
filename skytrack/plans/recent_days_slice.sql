-- Stored rows of the UTC day of as_of and the day before.
SELECT * FROM flight_days WHERE ingest_date IN (DATE ':day0', DATE ':day1')
