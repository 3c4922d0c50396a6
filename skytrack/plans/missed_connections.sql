-- Connections that the schedule offered per airport and airline, and those that were missed.
WITH f AS (
  SELECT * FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), s AS (
  SELECT * FROM flight_schedules QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY notice_id DESC) = 1
), k AS (
  SELECT f.*, s.scheduled_departure_s AS leaves, s.scheduled_arrival_s AS due FROM f JOIN s USING (flight_id)
  WHERE departure_s IS NOT NULL AND arrival_s < 4102444800 AND leaves IS NOT NULL AND due IS NOT NULL
)
SELECT a.dest_icao AS airport_icao, a.airline_icao, count(*) AS connections,
       count(*) FILTER (WHERE b.departure_s - a.arrival_s < 2700) AS missed
FROM k a JOIN k b ON a.airline_icao = b.airline_icao AND a.dest_icao = b.origin_icao AND a.flight_id <> b.flight_id
  AND b.leaves - a.due BETWEEN 2700 AND 14400
GROUP BY a.dest_icao, a.airline_icao
