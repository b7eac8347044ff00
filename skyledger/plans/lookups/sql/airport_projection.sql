-- uses: airports
SELECT iata, airport, lat, long FROM airports WHERE iata = 'ZUQ'
