-- uses: route_legs
WITH sorted AS (
    SELECT origin, dest, carrier, count(*) AS n_delays, list(arr_delay ORDER BY arr_delay) AS delays
    FROM route_legs
    WHERE carrier IS NOT NULL AND arr_delay IS NOT NULL
    GROUP BY ALL)
SELECT origin, dest, carrier, n_delays,
       delays[(50 * n_delays + 99) // 100] AS p50,
       delays[(90 * n_delays + 99) // 100] AS p90,
       delays[(99 * n_delays + 99) // 100] AS p99,
       delays[-1] AS max_delay
FROM sorted
