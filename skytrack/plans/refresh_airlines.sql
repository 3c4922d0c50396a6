-- One airline lookup row per feed row, unchanged.
SELECT name AS airline_name, code AS airline_code, icao AS airline_icao FROM airline_feed
