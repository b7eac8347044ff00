-- Each write once, with the white space around its value removed.
SELECT DISTINCT * REPLACE (
    regexp_replace(cell_value, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS cell_value)
FROM airport_puts
