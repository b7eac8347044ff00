-- The raw records that have both airports.
SELECT * FROM legs WHERE origin IS NOT NULL AND dest IS NOT NULL
