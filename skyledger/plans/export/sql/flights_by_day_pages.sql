-- uses: flight_entries
SELECT day_key, ceil(place / 500)::BIGINT AS page_no, count(*) AS n_flights, list(entry ORDER BY place) AS flights
FROM flight_entries
GROUP BY ALL
