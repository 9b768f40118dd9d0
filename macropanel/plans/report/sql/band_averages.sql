WITH histories AS (
    SELECT entity_id, list(real_rate_10y ORDER BY date DESC) AS rates
    FROM {{real_rate_metrics}}
    GROUP BY entity_id
)
SELECT entity_id,
       if(list_unique(rates[1:6]) = 1, rates[1], list_avg(rates[1:6])) AS recent_avg,
       if(list_unique(rates[7:12]) = 1, rates[7], list_avg(rates[7:12])) AS prior_avg
FROM histories
