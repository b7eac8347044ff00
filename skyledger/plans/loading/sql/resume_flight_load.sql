-- uses: accepted_flight_lines, loaded_flight_lines
WITH files AS (SELECT file_name, count(*) - 1 AS n_lines FROM flight_lines GROUP BY ALL),
accepted AS (SELECT file_name, count(*) AS n FROM accepted_flight_lines GROUP BY ALL),
loaded AS (SELECT file_name, count(*) AS n FROM loaded_flight_lines GROUP BY ALL)
SELECT file_name, n_lines,
       n_lines - coalesce(accepted.n, 0) AS n_rejected,
       coalesce(loaded.n, 0) AS n_stored,
       coalesce(accepted.n, 0) - coalesce(loaded.n, 0) AS n_overwritten
FROM files LEFT JOIN accepted USING (file_name) LEFT JOIN loaded USING (file_name)
