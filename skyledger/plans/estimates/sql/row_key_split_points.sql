-- uses: carrier_frequency
WITH cells AS (
    SELECT origin || dest AS row_key, count(*) OVER (ORDER BY origin || dest) AS up_to, count(*) OVER () AS total
    FROM carrier_frequency)
SELECT split_no::INT AS split_no, min(row_key) AS split_key
FROM range(1, 16) AS splits(split_no) JOIN cells ON up_to * 16 >= split_no * total
GROUP BY ALL
