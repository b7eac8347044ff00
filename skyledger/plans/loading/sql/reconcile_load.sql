-- uses: parsed_airport_lines, union_years, load_airports, load_flights, load_routes
WITH checks(check_name, source_count, loaded_count) AS (VALUES
    ('airports', (SELECT count(*) FROM parsed_airport_lines), (SELECT count(*) FROM load_airports)),
    ('flight_days',
     (SELECT count(DISTINCT (year, month, day)) FROM union_years),
     (SELECT count(DISTINCT day_key) FROM load_flights)),
    ('flights',
     (SELECT count(DISTINCT (year, month, day, carrier, flight_num, origin, dest)) FROM union_years),
     (SELECT count(*) FROM load_flights)),
    ('routes',
     (SELECT count(DISTINCT (origin, dest)) FROM union_years),
     (SELECT count(DISTINCT (origin, dest)) FROM load_routes)))
SELECT *, source_count = loaded_count AS matches FROM checks
