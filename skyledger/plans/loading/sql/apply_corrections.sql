-- uses: parsed_airport_lines
WITH fixes AS (
    SELECT * EXCLUDE (fix_id) FROM airport_fixes QUALIFY fix_id = max(fix_id) OVER (PARTITION BY file_name, line_no))
SELECT *, TRUE AS repaired FROM fixes SEMI JOIN parsed_airport_lines USING (file_name, line_no)
UNION ALL
SELECT * EXCLUDE (well_formed), FALSE
FROM parsed_airport_lines ANTI JOIN fixes USING (file_name, line_no)
WHERE well_formed
