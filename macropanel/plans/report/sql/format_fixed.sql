SELECT entity_id, date,
       ifnull(printf('%.2f', real_rate_10y), 'N/A') AS real_rate_10y,
       ifnull(printf('%.2f', real_mortgage_30y), 'N/A') AS real_mortgage_30y,
       ifnull(printf('%.2f', real_deposit_yield), 'N/A') AS real_deposit_yield
FROM {{real_rate_metrics}}
