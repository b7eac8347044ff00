-- uses: route_legs
WITH centred AS (
    SELECT seq, origin, dest, air_time, median(air_time::DOUBLE) OVER (PARTITION BY origin, dest) AS route_median
    FROM route_legs
    WHERE air_time IS NOT NULL)
SELECT *, median(abs(air_time - route_median)) OVER route AS route_mad
FROM centred
WINDOW route AS (PARTITION BY origin, dest)
QUALIFY count(*) OVER route >= 10 AND abs(air_time - route_median) > 6 * greatest(route_mad, 1)
