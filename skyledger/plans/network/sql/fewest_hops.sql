-- uses: route_avg_duration as routes
WITH RECURSIVE reached(iata, hops, previous_iata) USING KEY (iata) AS (
    SELECT 'QVX', 0, NULL::TEXT
    UNION ALL
    SELECT dest, hops + 1, min(origin)
    FROM reached JOIN routes ON origin = iata
    WHERE dest NOT IN (SELECT iata FROM recurring.reached)
    GROUP BY ALL)
SELECT * FROM reached
