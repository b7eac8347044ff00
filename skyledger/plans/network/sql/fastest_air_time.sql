-- uses: links
WITH RECURSIVE reached(iata, total_minutes, hops) USING KEY (iata) AS (
    SELECT 'QVX', 0::BIGINT, 0
    UNION ALL
    SELECT dest, here.total_minutes + minutes AS total, here.hops + 1 AS steps
    FROM reached AS here JOIN links ON origin = here.iata LEFT JOIN recurring.reached AS known ON known.iata = dest
    WHERE known.iata IS NULL OR (total, steps) < (known.total_minutes, known.hops)
    QUALIFY row_number() OVER (PARTITION BY dest ORDER BY total, steps) = 1)
SELECT * FROM reached
