-- uses: apply_corrections
SELECT iata,
       regexp_replace(
           COLUMNS('^(airport|city|state|country|lat|long)$'),
           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS "\1",
       repaired
FROM apply_corrections
WHERE iata <> ''
QUALIFY row_number() OVER (PARTITION BY iata ORDER BY file_name DESC, line_no DESC) = 1
