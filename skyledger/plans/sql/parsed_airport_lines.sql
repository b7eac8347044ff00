-- The data lines of the airport files, split at the commas outside quotes.
WITH split AS (
    SELECT file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no,
           [if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)] AS fields
    FROM airport_lines)
SELECT file_name, line_no, len(fields) = 7 AS well_formed,
       fields[1] AS iata, fields[2] AS airport, fields[3] AS city, fields[4] AS state, fields[5] AS country,
       fields[6] AS lat, fields[7] AS long
FROM split
WHERE line_no > 1
