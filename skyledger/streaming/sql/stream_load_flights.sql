-- uses: dedup_last_write
SELECT * FROM dedup_last_write
