SELECT entity_id, date, if(cpi_lag_12 > 0, 100 * (cpiaucsl / cpi_lag_12 - 1), NULL) AS inflation_yoy
FROM {{lag_periods}}
