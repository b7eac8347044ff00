SELECT seq, carrier, flight_num, origin, dest, carrier || flight_num || origin || dest AS flight_id FROM legs
