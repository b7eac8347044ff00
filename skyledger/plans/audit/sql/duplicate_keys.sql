SELECT min(seq) AS first_seq, max(seq) AS last_seq, year, month, day, carrier, flight_num, origin, dest,
       count(*) AS n_records
FROM legs
GROUP BY ALL
HAVING count(*) > 1
