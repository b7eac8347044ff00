WITH widths AS (SELECT row_key, count(DISTINCT qualifier) AS cells, count(*) AS versions FROM flight_cells GROUP BY ALL)
SELECT count(*) AS n_row_keys,
       coalesce(sum(cells), 0)::BIGINT AS n_cells,
       coalesce(sum(versions), 0)::BIGINT AS n_versions,
       first(row_key ORDER BY cells DESC, row_key) AS widest_row_key,
       max(cells) AS widest_row_cells
FROM widths
