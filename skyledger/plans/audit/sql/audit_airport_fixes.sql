-- uses: parsed_airport_lines
WITH fixes AS (
    SELECT file_name, line_no, fix_id, iata AS fixed_iata, count(*) OVER same_line AS n_fixes
    FROM airport_fixes
    WINDOW same_line AS (PARTITION BY file_name, line_no)
    QUALIFY fix_id = max(fix_id) OVER same_line),
judged AS (SELECT file_name, line_no, iata, NOT well_formed OR iata = '' AS is_faulty FROM parsed_airport_lines)
SELECT file_name, line_no,
       CASE WHEN is_faulty IS NULL THEN 'no_line'
            WHEN fix_id IS NULL THEN 'unrepaired'
            WHEN fixed_iata IS NULL OR fixed_iata = '' THEN 'bad_fix'
            WHEN is_faulty THEN 'repaired'
            ELSE 'overridden' END AS status,
       coalesce(n_fixes, 0) AS n_fixes, fix_id,
       CASE WHEN status = 'overridden' THEN fixed_iata <> iata END AS changes_code
FROM judged FULL JOIN fixes USING (file_name, line_no)
WHERE is_faulty OR fix_id IS NOT NULL
