-- uses: flights, airports, stripped_puts
WITH renamings AS (SELECT * FROM stripped_puts WHERE qualifier = 'airport')
SELECT seq, day_key, origin, if(put_seq IS NULL, airport, cell_value) AS origin_airport, put_seq
FROM flights
LEFT JOIN airports ON airports.iata = origin
LEFT JOIN renamings ON renamings.iata = origin AND put_at <= flight_date
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY put_at DESC, put_seq DESC) = 1
