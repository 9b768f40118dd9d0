SELECT entity_id, date, real_rate_10y,
       if(real_rate_10y > lag(real_rate_10y) OVER (PARTITION BY entity_id ORDER BY date), 'up', 'down')
           AS direction
FROM {{real_rate_metrics}}
