-- uses: route_summary
SELECT * FROM route_summary
