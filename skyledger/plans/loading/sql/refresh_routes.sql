-- uses: route_legs, route_summary
WITH earlier AS (
    SELECT origin, dest, carrier,
           (row_number() OVER (PARTITION BY origin, dest ORDER BY count(*) DESC, carrier))::INT AS previous_rank
    FROM route_legs
    WHERE carrier IS NOT NULL AND received_at < TIMESTAMP '2008-01-01'
    GROUP BY origin, dest, carrier)
SELECT * FROM route_summary LEFT JOIN earlier USING (origin, dest, carrier)
