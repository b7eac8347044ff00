SELECT iata, qualifier, cell_value, put_at, put_seq, count(*) OVER cell AS n_versions
FROM (SELECT DISTINCT * FROM airport_puts)
WINDOW cell AS (PARTITION BY iata, qualifier)
QUALIFY row_number() OVER (cell ORDER BY put_at DESC, put_seq DESC) = 1
