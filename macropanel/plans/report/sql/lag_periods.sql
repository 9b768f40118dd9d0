WITH panel AS {{monthly_panel}}
SELECT now.entity_id, now.date, now.cpiaucsl, base.cpiaucsl AS cpi_lag_12
FROM panel AS now
LEFT JOIN panel AS base ON base.entity_id = now.entity_id AND base.date + INTERVAL 1 YEAR = now.date
