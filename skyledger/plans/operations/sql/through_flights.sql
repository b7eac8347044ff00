-- uses: flights
WITH ordered AS (
    SELECT *, row_number() OVER number AS place, lag(dest) OVER number AS came_to
    FROM flights
    WINDOW number AS (PARTITION BY day_key, carrier, flight_num ORDER BY sched_dep_time NULLS LAST, seq))
SELECT day_key, carrier, flight_num, count(*)::INT AS n_legs,
       string_agg(origin || '-' || dest, ',' ORDER BY place) AS itinerary,
       arg_min(origin, place) AS first_origin, arg_max(dest, place) AS last_dest,
       sum(distance)::BIGINT AS total_distance, bool_and(origin = came_to) AS is_connected
FROM ordered
GROUP BY ALL
HAVING count(*) > 1
