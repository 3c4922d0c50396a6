-- Per listed flight: polls, listing span, callsigns and most listed airline.
WITH l AS (SELECT DISTINCT * FROM flight_list), a AS (
  SELECT flight_id, airline_icao FROM (
    SELECT flight_id, airline_icao, count(*) AS n FROM l WHERE airline_icao IS NOT NULL GROUP BY ALL
  ) QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY n DESC, airline_icao) = 1
)
SELECT l.flight_id, count(DISTINCT poll_id) AS polls, min(listed_at) AS first_listed_at,
       max(listed_at) AS last_listed_at, count(DISTINCT callsign) AS callsigns, any_value(a.airline_icao) AS airline_icao
FROM l LEFT JOIN a ON a.flight_id = l.flight_id GROUP BY l.flight_id
