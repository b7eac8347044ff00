WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM airport_puts)
    WINDOW writes AS (PARTITION BY iata, qualifier ORDER BY put_at, put_seq)
    QUALIFY row_number() OVER writes = 1 OR cell_value IS DISTINCT FROM lag(cell_value) OVER writes)
SELECT iata, qualifier, (row_number() OVER cell)::INT AS version_no, cell_value,
       put_at AS valid_from, lead(put_at) OVER cell AS valid_to
FROM changes
WINDOW cell AS (PARTITION BY iata, qualifier ORDER BY put_at, put_seq)
