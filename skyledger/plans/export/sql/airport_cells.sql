-- uses: airports
SELECT iata AS row_key, 'I' AS family,
       unnest(['airport', 'city', 'state', 'country', 'lat', 'long']) AS qualifier,
       unnest([airport, city, state, country, lat, long]) AS cell_value
FROM airports
