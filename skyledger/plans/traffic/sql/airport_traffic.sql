-- uses: flights, airports
WITH leaving AS (
    SELECT origin AS iata, count(*) AS n, count(DISTINCT dest) AS destinations, avg(dep_delay) AS avg_dep_delay
    FROM flights
    GROUP BY ALL),
landing AS (SELECT dest AS iata, count(*) AS n, avg(arr_delay) AS avg_arr_delay FROM flights GROUP BY ALL),
leaders AS (
    SELECT origin AS iata, carrier AS top_carrier
    FROM flights
    GROUP BY origin, carrier
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY count(*) DESC, carrier) = 1)
SELECT iata, airport, state, coalesce(leaving.n, 0) AS n_departures, coalesce(landing.n, 0) AS n_arrivals,
       coalesce(destinations, 0) AS n_destinations, top_carrier, avg_dep_delay, avg_arr_delay
FROM leaving FULL JOIN landing USING (iata) LEFT JOIN leaders USING (iata) LEFT JOIN airports USING (iata)
