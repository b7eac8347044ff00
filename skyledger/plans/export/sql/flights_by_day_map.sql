-- uses: flight_entries
SELECT day_key, count(*) AS n_flights, list(entry ORDER BY place) AS flights FROM flight_entries GROUP BY ALL
