SELECT entity_id, date, real_rate_10y FROM {{real_rate_metrics}} ORDER BY entity_id, date
