-- uses: airport_cells
SELECT DISTINCT request_id, qualifier AS attribute_name, iata, cell_value AS attribute_value
FROM lookup_requests JOIN airport_cells ON iata = row_key
WHERE kind = 'airport' AND (wanted IS NULL OR len(wanted) = 0 OR list_contains(wanted, qualifier))
