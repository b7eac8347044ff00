-- uses: located_airports
WITH served AS (
    SELECT * FROM located_airports WHERE iata IN (SELECT origin FROM legs UNION SELECT dest FROM legs)),
unserved AS (SELECT * FROM located_airports ANTI JOIN served USING (iata)),
pairs AS (
    SELECT a.iata, b.iata AS nearest_iata, 2 * 3958.8 * asin(least(1, sqrt(
               sin((b.phi - a.phi) / 2) ^ 2 + cos(a.phi) * cos(b.phi) * sin((b.theta - a.theta) / 2) ^ 2))) AS miles
    FROM unserved AS a JOIN served AS b ON b.phi BETWEEN a.phi - 0.01 AND a.phi + 0.01
    WHERE miles <= 25)
SELECT iata, nearest_iata, miles
FROM unserved LEFT JOIN pairs USING (iata)
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY miles, nearest_iata) = 1
