-- uses: flown_flights
WITH RECURSIVE reached(iata, arrival_at) USING KEY (iata) AS (
    SELECT dest, min(arrives) FROM flown_flights WHERE origin = 'QVX' AND departs >= TIMESTAMP '2007-01-02' GROUP BY ALL
    UNION ALL
    SELECT dest, min(arrives)
    FROM reached AS here
    JOIN flown_flights ON origin = here.iata AND departs >= here.arrival_at + INTERVAL 30 MINUTE
    LEFT JOIN recurring.reached AS known ON known.iata = dest
    WHERE known.iata IS NULL OR arrives < known.arrival_at
    GROUP BY ALL)
SELECT * FROM reached WHERE iata <> 'QVX'
