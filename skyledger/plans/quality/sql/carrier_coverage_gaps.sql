-- uses: dated_legs
WITH heard AS (
    SELECT carrier, flight_date, lead(flight_date) OVER (PARTITION BY carrier ORDER BY flight_date) AS next_date
    FROM dated_legs
    WHERE carrier IS NOT NULL)
SELECT carrier, flight_date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - flight_date - 1)::INT AS n_days
FROM heard
WHERE next_date - flight_date > 1
