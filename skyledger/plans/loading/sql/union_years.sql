-- uses: parsed_flight_lines
SELECT * EXCLUDE (line_no, well_formed) FROM parsed_flight_lines WHERE well_formed
