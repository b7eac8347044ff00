-- uses: airports
SELECT * FROM airports WHERE iata = 'QVX'
