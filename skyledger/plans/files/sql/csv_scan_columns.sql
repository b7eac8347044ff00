-- uses: union_years
SELECT file_name, byte_offset, origin, dest, carrier, tail_num, air_time, dep_delay, arr_delay FROM union_years
