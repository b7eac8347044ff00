SELECT count(*) AS n_records,
       count(*) FILTER (year = 2007 AND month = 1 AND day = 1) AS n_on_day,
       count(*) FILTER (year = 2007 AND month = 1 AND day = 1 AND flight_num = 2891) AS n_on_day_and_number,
       count(DISTINCT (year, month, day)) AS n_days,
       count(DISTINCT (origin, dest)) AS n_routes,
       count(DISTINCT (year, month, day, carrier, flight_num, origin, dest)) AS n_flight_keys
FROM legs
