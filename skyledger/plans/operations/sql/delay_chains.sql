-- uses: flights
WITH marked AS (
    SELECT *, row_number() OVER rotation AS place,
           (dep_delay >= 15 AND lag(arr_delay) OVER rotation >= 15 AND lag(dest) OVER rotation = origin) IS TRUE
               AS inherited
    FROM flights
    WHERE tail_num IS NOT NULL AND sched_dep_time IS NOT NULL
    WINDOW rotation AS (PARTITION BY tail_num, day_key ORDER BY sched_dep_time, seq)),
chained AS (
    SELECT *, count(*) FILTER (NOT inherited) OVER (PARTITION BY tail_num, day_key ORDER BY place) AS chain_no
    FROM marked)
SELECT arg_min(seq, place) AS root_seq, tail_num, day_key, arg_min(origin, place) AS root_origin,
       (count(*) - 1)::INT AS n_following, (sum(dep_delay) FILTER (inherited))::BIGINT AS knock_on_minutes
FROM chained
GROUP BY tail_num, day_key, chain_no
HAVING count(*) > 1
