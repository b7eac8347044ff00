-- uses: airport_cells, stripped_puts
WITH attributes AS (SELECT unnest(['airport', 'city', 'state', 'country', 'lat', 'long']) AS qualifier),
versions AS (
    SELECT row_key AS iata, qualifier, cell_value, TIMESTAMP '-infinity' AS put_at FROM airport_cells
    UNION ALL BY NAME
    SELECT * FROM stripped_puts SEMI JOIN attributes USING (qualifier) WHERE iata <> ''),
questions AS (
    SELECT DISTINCT request_id, asked_at, iata, qualifier
    FROM lookup_requests AS request
    JOIN attributes ON wanted IS NULL OR len(wanted) = 0 OR list_contains(wanted, qualifier)
    WHERE kind = 'airport' AND EXISTS (FROM versions WHERE iata = request.iata AND put_at <= asked_at))
SELECT request_id, asked.qualifier AS attribute_name, asked.iata, cell_value AS attribute_value, put_seq
FROM questions AS asked
LEFT JOIN versions ON versions.iata = asked.iata AND versions.qualifier = asked.qualifier AND put_at <= asked_at
QUALIFY row_number() OVER (PARTITION BY request_id, asked.qualifier ORDER BY put_at DESC, put_seq DESC) = 1
