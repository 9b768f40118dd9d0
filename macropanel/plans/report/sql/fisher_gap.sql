SELECT entity_id, date, dgs10, inflation_yoy, real_rate_10y FROM {{real_rate_metrics}}
