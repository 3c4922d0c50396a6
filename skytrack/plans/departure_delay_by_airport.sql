-- Real against scheduled departure per origin airport.
WITH d AS (
  SELECT identification.id AS flight_id, "time".real.departure AS departure_s, airport.origin.code.icao AS airport_icao
  FROM flight_details WHERE identification.id IS NOT NULL AND "time".real.departure <> 0
  QUALIFY row_number() OVER (PARTITION BY identification.id ORDER BY seq DESC) = 1
), s AS (
  SELECT * FROM flight_schedules QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY notice_id DESC) = 1
), j AS (
  SELECT airport_icao, departure_s - scheduled_departure_s AS delay FROM d JOIN s USING (flight_id)
  WHERE airport_icao IS NOT NULL AND scheduled_departure_s IS NOT NULL
)
SELECT airport_icao, count(*) AS flights, avg(delay) AS mean_delay_s, avg((delay > 900)::INTEGER) AS late_share
FROM j GROUP BY airport_icao
