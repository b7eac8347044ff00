WITH bound AS (
    SELECT file_name, row_number() OVER file AS line_no,
           string_split(first(line) OVER file, ',') AS names, string_split(line, ',') AS fields
    FROM flight_lines
    WINDOW file AS (PARTITION BY file_name ORDER BY byte_offset)),
cells AS (
    SELECT file_name, line_no, unnest(names) AS column_name, unnest(fields) AS raw_value
    FROM bound
    WHERE line_no > 1 AND len(names) = len(fields))
SELECT *, if(regexp_full_match(raw_value, '-?[0-9]+'), 'out_of_range', 'not_integer') AS reason
FROM cells
WHERE column_name IN (
        'Year', 'Month', 'DayofMonth', 'FlightNum', 'DepTime', 'ArrTime', 'Distance', 'AirTime', 'DepDelay', 'ArrDelay')
  AND raw_value NOT IN ('', 'NA')
  AND (reason = 'not_integer' OR TRY_CAST(raw_value AS INT) IS NULL)
