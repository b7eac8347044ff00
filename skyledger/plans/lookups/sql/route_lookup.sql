-- uses: route_summary
SELECT * FROM route_summary WHERE origin = 'QVX' AND dest = 'ZUQ' ORDER BY carrier_rank
