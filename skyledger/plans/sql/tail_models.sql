-- One model per aircraft.
SELECT tail_num, min(model) AS model FROM planes GROUP BY ALL
