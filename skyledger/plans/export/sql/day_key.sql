-- uses: dated_legs
SELECT seq, legs.year, legs.month, legs.day, day_key FROM legs LEFT JOIN dated_legs USING (seq)
