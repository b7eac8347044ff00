WITH names AS (
    SELECT unnest(['year', 'month', 'day', 'carrier', 'flight_num', 'origin', 'dest', 'dep_time', 'arr_time',
                   'tail_num', 'distance', 'air_time', 'dep_delay', 'arr_delay']) AS column_name),
counts AS (
    SELECT column_name, spelling, count(*) AS n,
           if(column_name IN ('carrier', 'origin', 'dest', 'tail_num'), 0, TRY_CAST(spelling AS INT)) AS number
    FROM (UNPIVOT (SELECT COLUMNS(*)::TEXT FROM legs) ON COLUMNS(*) INTO NAME column_name VALUE spelling)
    GROUP BY ALL)
SELECT column_name,
       ((SELECT count(*) FROM legs) - coalesce(sum(n), 0))::BIGINT AS n_null,
       count(spelling) AS n_distinct,
       first(spelling ORDER BY number, spelling) AS min_value,
       last(spelling ORDER BY number, spelling) AS max_value,
       first(spelling ORDER BY n DESC, number, spelling) AS top_value,
       max(n) AS top_count
FROM names LEFT JOIN counts USING (column_name)
GROUP BY column_name
