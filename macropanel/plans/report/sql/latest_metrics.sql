-- Each entity's latest valid month.
SELECT * FROM {{real_rate_metrics}} QUALIFY date = max(date) OVER (PARTITION BY entity_id)
