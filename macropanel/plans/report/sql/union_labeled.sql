SELECT if(series_id = 'MMNRNJ', 'deposit_savings', 'mortgage_30y') AS product,
       entity_id, series_id, month, month_value AS value
FROM {{report_months}}
WHERE series_id IN ('MORTGAGE30US', 'MMNRNJ') AND month_value IS NOT NULL
