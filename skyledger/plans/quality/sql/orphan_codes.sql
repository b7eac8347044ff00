WITH used AS (
    UNPIVOT (SELECT seq, origin, dest, carrier, tail_num FROM legs)
    ON origin, dest, carrier, tail_num INTO NAME column_name VALUE code),
known AS (
    SELECT unnest(['origin', 'dest']) AS column_name, iata AS code FROM airport_records
    UNION ALL SELECT 'carrier', carrier FROM carriers
    UNION ALL SELECT 'tail_num', tail_num FROM planes)
SELECT column_name, code, count(*) AS n_records, min(seq) AS first_seq
FROM used ANTI JOIN known USING (column_name, code)
GROUP BY ALL
