-- uses: flown_flights
SELECT this.seq, tail_num, this.day_key, count(*) AS n_overlaps
FROM flown_flights AS this JOIN flown_flights AS other USING (tail_num)
WHERE this.seq <> other.seq AND this.departs < other.arrives AND other.departs < this.arrives
GROUP BY ALL
