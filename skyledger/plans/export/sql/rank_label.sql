-- uses: carrier_rank
SELECT origin, dest, carrier, ranks.carrier_rank, printf('%05d', ranks.carrier_rank) AS rank_label
FROM carrier_rank AS ranks
