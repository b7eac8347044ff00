-- uses: flights
WITH asked AS (
    SELECT DISTINCT request_id, date_prefix, CASE
        WHEN regexp_full_match(date_prefix, '[1-9][0-9]{7}') AND try_strptime(date_prefix, '%Y%m%d') IS NOT NULL
            THEN 'day'
        WHEN regexp_full_match(date_prefix, '[1-9][0-9]{3}(0[1-9]|1[0-2])') THEN 'month'
        ELSE 'invalid' END AS status
    FROM lookup_requests
    WHERE kind = 'flights'),
daily AS (SELECT day_key, count(*) AS n FROM flights GROUP BY ALL)
SELECT request_id, date_prefix, status,
       if(status = 'invalid', NULL, count(day_key))::INT AS n_days,
       if(status = 'invalid', NULL, coalesce(sum(n), 0))::BIGINT AS n_flights
FROM asked LEFT JOIN daily ON starts_with(day_key, date_prefix)
GROUP BY request_id, date_prefix, status
