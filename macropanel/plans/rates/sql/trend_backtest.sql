WITH spans AS (
    SELECT entity_id, list(real_rate_10y) OVER (PARTITION BY entity_id ORDER BY date
                                                ROWS BETWEEN 11 PRECEDING AND 6 FOLLOWING) AS rates
    FROM {{real_rate_metrics}}
), moves AS (
    SELECT entity_id, list_avg(rates[7:12]) - list_avg(rates[1:6]) AS trend,
           list_avg(rates[13:18]) - list_avg(rates[7:12]) AS move
    FROM spans
    WHERE len(rates) = 18
)
SELECT entity_id, if(trend > 1e-9, 'up', 'down') AS signal, if(move > 1e-9, 'up', 'down') AS outcome,
       count(*) AS month_count, avg(move) AS mean_move
FROM moves
GROUP BY ALL
