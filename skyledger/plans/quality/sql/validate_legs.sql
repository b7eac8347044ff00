SELECT seq, 'missing_key' AS rule_name
FROM legs
WHERE carrier IS NULL OR flight_num IS NULL OR origin IS NULL OR dest IS NULL
UNION
SELECT seq, 'bad_date' FROM legs WHERE year NOT BETWEEN 1000 AND 9999 OR try(make_date(year, month, day)) IS NULL
UNION
SELECT seq, 'bad_clock'
FROM (SELECT seq, unnest([dep_time, arr_time, sched_dep_time]) AS clock FROM legs)
WHERE clock NOT BETWEEN 0 AND 2400 OR clock % 100 >= 60
UNION
SELECT seq, 'bad_code'
FROM (SELECT seq, unnest([carrier, origin, dest, tail_num]) AS code FROM legs)
WHERE NOT regexp_full_match(code, '[A-Z0-9]+')
UNION
SELECT seq, 'bad_measure' FROM legs WHERE air_time <= 0 OR distance <= 0
