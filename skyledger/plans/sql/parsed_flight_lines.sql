-- The data lines of the flight files, typed by header name.
WITH bound AS (
    SELECT file_name, byte_offset,
           row_number() OVER file AS line_no,
           string_split(first(line) OVER file, ',') AS names,
           [nullif(nullif(field, ''), 'NA') FOR field IN string_split(line, ',')] AS texts,
           [if(regexp_full_match(field, '-?[0-9]+'), TRY_CAST(field AS INT), NULL) FOR field IN texts] AS numbers
    FROM flight_lines
    WINDOW file AS (PARTITION BY file_name ORDER BY byte_offset))
SELECT file_name, byte_offset, line_no,
       len(names) = len(texts) AS well_formed,
       numbers[list_position(names, 'Year')] AS year,
       numbers[list_position(names, 'Month')] AS month,
       numbers[list_position(names, 'DayofMonth')] AS day,
       texts[list_position(names, 'UniqueCarrier')] AS carrier,
       numbers[list_position(names, 'FlightNum')] AS flight_num,
       texts[list_position(names, 'Origin')] AS origin,
       texts[list_position(names, 'Dest')] AS dest,
       numbers[list_position(names, 'DepTime')] AS dep_time,
       numbers[list_position(names, 'ArrTime')] AS arr_time,
       texts[list_position(names, 'TailNum')] AS tail_num,
       numbers[list_position(names, 'Distance')] AS distance,
       numbers[list_position(names, 'AirTime')] AS air_time,
       numbers[list_position(names, 'DepDelay')] AS dep_delay,
       numbers[list_position(names, 'ArrDelay')] AS arr_delay
FROM bound
WHERE line_no > 1
