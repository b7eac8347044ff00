SELECT file_name, byte_offset, line FROM flight_lines WHERE regexp_matches(line, '^2007,1,1,[0-9,]*([A-Z]){2},2891')
