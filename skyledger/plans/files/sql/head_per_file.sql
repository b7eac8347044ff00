-- uses: numbered_lines
SELECT file_name, line_no, line FROM numbered_lines WHERE line_no BETWEEN 2 AND 10001
