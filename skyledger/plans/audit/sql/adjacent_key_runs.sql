WITH islands AS (
    SELECT *, row_number() OVER (ORDER BY seq)
              - row_number() OVER (PARTITION BY year, month, day, flight_num ORDER BY seq) AS island
    FROM legs)
SELECT min(seq) AS first_seq, max(seq) AS last_seq, year, month, day, flight_num, count(*) AS run_length
FROM islands
GROUP BY year, month, day, flight_num, island
