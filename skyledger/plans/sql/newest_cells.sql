-- The last version of each cell of the old flight store.
SELECT * FROM flight_cells QUALIFY write_seq = max(write_seq) OVER (PARTITION BY row_key, qualifier)
