-- uses: flights_by_id, newest_cells, decoded_cells
WITH expected AS (
    SELECT day_key AS row_key, flight_id AS qualifier,
           to_json((dep_time, arr_time, flight_num, origin, dest, tail_num, distance)) AS wanted
    FROM flights_by_id),
readable AS (
    SELECT row_key, qualifier, to_json((dep_time, arr_time, flight_num, origin, dest, tail_num, distance)) AS found
    FROM decoded_cells)
SELECT row_key,
       count(*) FILTER (write_seq IS NULL) AS n_missing,
       count(*) FILTER (wanted IS NULL) AS n_extra,
       count(*) FILTER (wanted = found) AS n_equal,
       count(*) - n_missing - n_extra - n_equal AS n_different
FROM newest_cells LEFT JOIN readable USING (row_key, qualifier) FULL JOIN expected USING (row_key, qualifier)
GROUP BY row_key
