WITH in_files AS (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no FROM flight_lines)
SELECT file_name, line_no,
       if(line_no > 1, row_number() OVER (PARTITION BY line_no > 1 ORDER BY file_name, line_no), NULL) AS record_no,
       line
FROM in_files
