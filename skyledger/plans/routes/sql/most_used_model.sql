-- uses: route_legs, tail_models, carrier_frequency
WITH leaders AS (
    SELECT origin, dest, carrier, model AS top_model, count(*) AS top_model_flights, sum(count(*)) OVER fleet AS known
    FROM route_legs JOIN tail_models USING (tail_num)
    WHERE model IS NOT NULL
    GROUP BY origin, dest, carrier, model
    WINDOW fleet AS (PARTITION BY origin, dest, carrier)
    QUALIFY row_number() OVER (fleet ORDER BY count(*) DESC, model) = 1)
SELECT origin, dest, carrier, n_flights, coalesce(known, 0)::BIGINT AS n_with_model, top_model, top_model_flights
FROM carrier_frequency LEFT JOIN leaders USING (origin, dest, carrier)
