-- uses: airport_cells, stripped_puts
WITH writes AS (
    SELECT row_key AS iata, qualifier, cell_value FROM airport_cells
    UNION ALL BY NAME
    SELECT * FROM stripped_puts
    WHERE iata <> '' AND qualifier IN ('airport', 'city', 'state', 'country', 'lat', 'long')),
latest AS (
    SELECT * FROM writes
    QUALIFY row_number() OVER (PARTITION BY iata, qualifier ORDER BY put_at DESC NULLS LAST, put_seq DESC) = 1)
SELECT iata,
       max(cell_value) FILTER (qualifier = 'airport') AS airport,
       max(cell_value) FILTER (qualifier = 'city') AS city,
       max(cell_value) FILTER (qualifier = 'state') AS state,
       max(cell_value) FILTER (qualifier = 'country') AS country,
       max(cell_value) FILTER (qualifier = 'lat') AS lat,
       max(cell_value) FILTER (qualifier = 'long') AS long,
       count(put_seq)::INT AS n_written,
       iata NOT IN (SELECT row_key FROM airport_cells) AS is_new
FROM latest
GROUP BY iata
