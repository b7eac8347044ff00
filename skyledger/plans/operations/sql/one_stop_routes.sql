-- uses: links
WITH asked AS (
    SELECT origin, dest, count(DISTINCT request_id) AS n_requests
    FROM lookup_requests ANTI JOIN links USING (origin, dest)
    WHERE kind = 'route' AND origin <> dest
    GROUP BY ALL),
journeys AS (
    SELECT inbound.origin, onward.dest, inbound.dest AS stopover, inbound.minutes + onward.minutes AS minutes
    FROM links AS inbound JOIN links AS onward ON inbound.dest = onward.origin)
SELECT origin, dest, n_requests, count(stopover)::INT AS n_options,
       first(stopover ORDER BY minutes, stopover) AS via, min(minutes) AS total_minutes
FROM asked LEFT JOIN journeys USING (origin, dest)
GROUP BY ALL
