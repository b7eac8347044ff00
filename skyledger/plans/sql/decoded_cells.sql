-- The newest cells whose values are whole and in range, typed.
-- uses: newest_cells
WITH matched AS (
    SELECT row_key, qualifier, regexp_extract(
        cell_value,
        '^(\{)''DepTime'': (?:nan|(-?\d+)(?:\.0)?), ''ArrTime'': (?:nan|(-?\d+)(?:\.0)?), '
            || '''FlightNum'': (?:nan|(-?\d+)(?:\.0)?), ''Origin'': (nan|''[^'']*''), ''Dest'': (nan|''[^'']*''), '
            || '''TailNum'': (nan|''[^'']*''), ''Distance'': (?:nan|(-?\d+)(?:\.0)?)\}$',
        ['brace', 'dep', 'arr', 'num', 'origin', 'dest', 'tail', 'miles']) AS part
    FROM newest_cells)
SELECT row_key, qualifier,
       TRY_CAST(part.num AS INT) AS flight_num,
       nullif(part.origin, 'nan')[2:-2] AS origin,
       nullif(part.dest, 'nan')[2:-2] AS dest,
       TRY_CAST(part.dep AS INT) AS dep_time,
       TRY_CAST(part.arr AS INT) AS arr_time,
       nullif(part.tail, 'nan')[2:-2] AS tail_num,
       TRY_CAST(part.miles AS INT) AS distance
FROM matched
WHERE part.brace = '{'
  AND list_bool_and([n = '' OR TRY_CAST(n AS INT) IS NOT NULL FOR n IN [part.dep, part.arr, part.num, part.miles]])
