-- The routes between different airports, with their mean positive air time in whole minutes.
SELECT origin, dest, floor(avg(air_time) + 0.5)::BIGINT AS minutes
FROM legs
WHERE origin <> dest AND air_time > 0
GROUP BY ALL
