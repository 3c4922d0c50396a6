-- Flights and mean duration per route, from each flight's latest record.
WITH l AS (
  SELECT * FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
)
SELECT origin_icao, dest_icao, count(*) AS flight_count,
       avg(CASE WHEN departure_s IS NOT NULL AND arrival_s IS NOT NULL AND arrival_s < 4102444800 THEN (arrival_s - departure_s) / 3600.0 END) AS mean_duration_hours
FROM l WHERE origin_icao IS NOT NULL AND dest_icao IS NOT NULL GROUP BY ALL
