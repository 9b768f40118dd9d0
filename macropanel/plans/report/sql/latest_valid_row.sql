SELECT * FROM {{real_rate_metrics}}
WHERE real_mortgage_30y IS NOT NULL
QUALIFY date = max(date) OVER (PARTITION BY entity_id)
