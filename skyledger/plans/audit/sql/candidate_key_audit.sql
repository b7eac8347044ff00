WITH sizes AS (
    SELECT 'date' AS candidate, count(*) AS n FROM legs GROUP BY year, month, day
    UNION ALL SELECT 'date_number', count(*) FROM legs GROUP BY year, month, day, flight_num
    UNION ALL SELECT 'date_carrier_number', count(*) FROM legs GROUP BY year, month, day, flight_num, carrier
    UNION ALL SELECT 'full', count(*) FROM legs GROUP BY year, month, day, flight_num, carrier, origin, dest)
SELECT candidate, count(n) AS n_keys, count(*) FILTER (n > 1) AS n_repeated_keys,
       (SELECT count(*) FROM legs) - count(n) AS n_lost_records,
       coalesce(max(n), 0) AS max_records, max_records <= 1 AS is_unique
FROM (VALUES ('date'), ('date_number'), ('date_carrier_number'), ('full')) AS candidates(candidate)
LEFT JOIN sizes USING (candidate)
GROUP BY candidate
