-- uses: dated_legs
WITH departures AS (
    SELECT tail_num, air_time, flight_date + to_minutes(dep_time // 100 * 60 + dep_time % 100) AS departs
    FROM dated_legs
    WHERE tail_num IS NOT NULL AND dep_time BETWEEN 0 AND 2400 AND dep_time % 100 < 60),
marked AS (
    SELECT *, departs > lag(departs) OVER (PARTITION BY tail_num ORDER BY departs) + INTERVAL 360 MINUTE AS rested
    FROM departures),
numbered AS (SELECT *, count(*) FILTER (rested) OVER (PARTITION BY tail_num ORDER BY departs) AS period_no FROM marked)
SELECT tail_num, min(departs) AS first_departure, max(departs) AS last_departure, count(*) AS n_records,
       sum(air_time)::BIGINT AS total_air_time
FROM numbered
GROUP BY tail_num, period_no
