-- uses: parsed_airport_lines
SELECT * EXCLUDE (well_formed) FROM parsed_airport_lines WHERE well_formed
