-- uses: decoded_cells
WITH cells AS (SELECT *, flight_num || origin || dest AS ending FROM decoded_cells)
SELECT row_key AS day_key, qualifier AS flight_id, left(qualifier, -len(ending)) AS carrier,
       flight_num, origin, dest, dep_time, arr_time, tail_num, distance
FROM cells
WHERE regexp_full_match(row_key, '[1-9][0-9]{7}') AND try_strptime(row_key, '%Y%m%d') IS NOT NULL
  AND ends_with(qualifier, ending) AND qualifier <> ending
