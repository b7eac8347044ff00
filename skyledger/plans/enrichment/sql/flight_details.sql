-- uses: flights, airports, tail_models
SELECT seq, day_key, carrier, flight_num, origin, dest, tail_num, carrier_name,
       leaving.airport AS origin_airport, leaving.city AS origin_city,
       landing.airport AS dest_airport, landing.city AS dest_city, model
FROM flights
LEFT JOIN carriers USING (carrier)
LEFT JOIN tail_models USING (tail_num)
LEFT JOIN airports AS leaving ON leaving.iata = origin
LEFT JOIN airports AS landing ON landing.iata = dest
