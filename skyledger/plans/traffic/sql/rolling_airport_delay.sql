-- uses: flights
SELECT DISTINCT origin, day_key,
       count(*) OVER that_day AS n_flights, avg(dep_delay) OVER that_day AS avg_dep_delay,
       count(*) OVER that_week AS n_flights_7d, avg(dep_delay) OVER that_week AS avg_dep_delay_7d
FROM flights
WINDOW that_day AS (PARTITION BY origin, day_key),
       that_week AS (PARTITION BY origin ORDER BY flight_date RANGE INTERVAL 6 DAYS PRECEDING)
