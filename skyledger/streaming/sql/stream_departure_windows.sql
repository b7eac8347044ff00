-- uses: dated_legs
WITH windowed AS (
    SELECT *, flight_date + to_hours(sched_dep_time // 100 - unnest([0, 1])) AS window_start
    FROM dated_legs
    WHERE origin IS NOT NULL AND sched_dep_time BETWEEN 0 AND 2400 AND sched_dep_time % 100 < 60)
SELECT origin, window_start, count(*) AS n_records, count(*) FILTER (cancelled = 1) AS n_cancelled,
       count(*) FILTER (dep_delay >= 15) AS n_delayed, avg(dep_delay) AS avg_dep_delay
FROM windowed
GROUP BY ALL
