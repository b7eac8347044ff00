-- uses: carrier_frequency
WITH RECURSIVE edges AS (
    SELECT carrier, origin, dest FROM carrier_frequency UNION SELECT carrier, dest, origin FROM carrier_frequency),
joined(carrier, iata, other) AS (
    SELECT carrier, origin, origin FROM edges
    UNION
    SELECT carrier, iata, dest FROM joined JOIN edges USING (carrier) WHERE origin = other)
SELECT carrier, iata, min(other) AS component, count(*) AS component_size FROM joined GROUP BY ALL
