-- uses: union_years as legs, route_summary
SELECT * FROM route_summary
