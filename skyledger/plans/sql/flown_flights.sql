-- The flights with valid clocks, and their times.
-- uses: flights
SELECT *,
       flight_date + to_minutes(dep_time // 100 * 60 + dep_time % 100) AS departs,
       flight_date + to_minutes(arr_time // 100 * 60 + arr_time % 100 + if(arr_time < dep_time, 1440, 0)) AS arrives
FROM flights
WHERE dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60 AND arr_time BETWEEN 0 AND 2400 AND arr_time % 100 < 60
