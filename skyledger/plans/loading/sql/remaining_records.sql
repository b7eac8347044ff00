-- The raw records of the files that are not withdrawn.
-- uses: union_years
SELECT * FROM union_years WHERE NOT (starts_with(file_name, '2008') OR starts_with(file_name, 'resent'))
