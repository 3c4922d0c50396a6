-- Designators of stored records unknown to the airline list.
WITH r AS (SELECT DISTINCT * FROM flight_days)
SELECT airline_icao, count(*) AS record_count, count(DISTINCT flight_id) AS flight_count
FROM r WHERE airline_icao NOT IN (SELECT icao FROM airline_feed WHERE icao IS NOT NULL) GROUP BY ALL
