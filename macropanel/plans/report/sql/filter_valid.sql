WITH panel AS {{monthly_panel}}
SELECT now.*, base.cpiaucsl AS cpi_lag_12
FROM panel AS now
JOIN panel AS base ON base.entity_id = now.entity_id AND base.date + INTERVAL 1 YEAR = now.date
WHERE base.cpiaucsl > 0 AND now.dgs10 IS NOT NULL
