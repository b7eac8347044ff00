-- uses: route_legs, located_airports
WITH reported AS (
    SELECT origin, dest, distance AS reported_miles
    FROM route_legs
    GROUP BY origin, dest, distance
    QUALIFY row_number() OVER (PARTITION BY origin, dest ORDER BY count(distance) DESC, distance) = 1)
SELECT origin, dest, reported_miles,
       2 * 3958.8 * asin(sqrt(
           sin((b.phi - a.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((b.theta - a.theta) / 2) ^ 2))
           AS great_circle_miles,
       abs(reported_miles - great_circle_miles) > great_circle_miles / 10 AS suspect
FROM reported
LEFT JOIN located_airports AS a ON a.iata = origin
LEFT JOIN located_airports AS b ON b.iata = dest
