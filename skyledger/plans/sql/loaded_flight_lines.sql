-- The last accepted line of each flight.
-- uses: accepted_flight_lines
SELECT *
FROM accepted_flight_lines
QUALIFY row_number() OVER (
    PARTITION BY day_key, carrier, flight_num, origin, dest ORDER BY file_name DESC, byte_offset DESC) = 1
