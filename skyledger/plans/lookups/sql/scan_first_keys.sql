-- uses: newest_cells
SELECT row_key, qualifier, cell_value,
       (dense_rank() OVER (ORDER BY row_key))::INT AS key_pos,
       row_number() OVER (PARTITION BY row_key ORDER BY qualifier) AS cell_pos
FROM newest_cells
QUALIFY key_pos <= 3
