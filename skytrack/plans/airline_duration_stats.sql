-- Per airline: flights with valid times and their duration range and mean.
WITH l AS (
  SELECT * FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
)
SELECT airline_icao, count(*) AS flight_count, min(arrival_s - departure_s) AS min_duration_s,
       max(arrival_s - departure_s) AS max_duration_s, avg(arrival_s - departure_s) / 3600.0 AS mean_duration_hours
FROM l WHERE departure_s IS NOT NULL AND arrival_s IS NOT NULL AND arrival_s < 4102444800 GROUP BY ALL
