SELECT seq, iata,
       regexp_replace(
           COLUMNS('^(airport|city|state|country|lat|long)$'),
           '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS "\1"
FROM airport_records
