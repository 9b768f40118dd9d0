SELECT entity_id, date, real_rate_10y,
       (count(*) OVER (PARTITION BY entity_id ORDER BY date DESC))::INTEGER AS recency
FROM {{real_rate_metrics}}
