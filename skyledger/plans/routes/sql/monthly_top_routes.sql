-- uses: flights
WITH ranked AS (
    SELECT ym, make_date(year, month, 1) AS first_day, origin, dest, count(*) AS n_flights,
           (row_number() OVER (PARTITION BY ym ORDER BY count(*) DESC, origin, dest))::INT AS route_rank
    FROM flights
    GROUP BY ym, year, month, origin, dest)
SELECT this.ym, this.route_rank, this.origin, this.dest, this.n_flights, earlier.route_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.origin = this.origin AND earlier.dest = this.dest
    AND earlier.first_day = this.first_day - INTERVAL 1 MONTH
WHERE this.route_rank <= 10
