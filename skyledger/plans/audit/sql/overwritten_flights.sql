-- uses: keyed_legs
WITH versions AS (
    SELECT *, [dep_time::TEXT, arr_time::TEXT, tail_num, distance::TEXT,
               air_time::TEXT, dep_delay::TEXT, arr_delay::TEXT] AS own
    FROM keyed_legs),
pairs AS (
    SELECT *, lead(seq) OVER flight AS next_seq, lead(own) OVER flight AS later,
           ['dep_time', 'arr_time', 'tail_num', 'distance', 'air_time', 'dep_delay', 'arr_delay'] AS names
    FROM versions
    WINDOW flight AS (PARTITION BY day_key, carrier, flight_num, origin, dest ORDER BY seq))
SELECT seq, next_seq, day_key, carrier, flight_num, origin, dest,
       coalesce(array_to_string([names[i] FOR i IN range(1, 8) IF own[i] IS DISTINCT FROM later[i]], ','), '')
           AS changed_fields,
       list_bool_or([own[i] IS NOT NULL AND later[i] IS NULL FOR i IN range(1, 8)]) AS loses_value
FROM pairs
WHERE next_seq IS NOT NULL
