-- Flights airborne at each hour start of the tracked fortnight.
WITH l AS (
  SELECT * FROM flight_days QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY seq DESC) = 1
), v AS (SELECT * FROM l WHERE departure_s IS NOT NULL AND arrival_s IS NOT NULL AND arrival_s < 4102444800), h AS (
  SELECT 1777852800 + 3600 * i AS h FROM range(336) t(i)
)
SELECT make_timestamp(h.h * 1000000) AS hour_start,
       (SELECT count(*) FROM v WHERE v.departure_s <= h.h AND h.h < v.arrival_s) AS active_flights
FROM h ORDER BY h.h
