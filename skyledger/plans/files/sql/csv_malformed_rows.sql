WITH counted AS (
    SELECT 'airports' AS source_name, *, len(string_split(regexp_replace(line, '"[^"]*("|$)', '', 'g'), ',')) AS n
    FROM airport_lines
    UNION ALL
    SELECT 'flights', *, len(string_split(line, ',')) FROM flight_lines)
SELECT source_name, file_name, row_number() OVER file AS line_no,
       n::INT AS n_fields, (first(n) OVER file)::INT AS expected_fields, line
FROM counted
WINDOW file AS (PARTITION BY source_name, file_name ORDER BY byte_offset)
QUALIFY n_fields <> expected_fields
