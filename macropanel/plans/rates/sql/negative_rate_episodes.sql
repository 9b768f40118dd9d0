WITH months AS (
    SELECT *, date = max(date) OVER (PARTITION BY entity_id) AS is_latest,
           lag(real_rate_10y) OVER past < 0 AND lag(date) OVER past + INTERVAL 1 MONTH = date AS continues
    FROM {{real_rate_metrics}}
    WINDOW past AS (PARTITION BY entity_id ORDER BY date)
), negative AS (
    SELECT *, max(if(continues, NULL, date)) OVER (PARTITION BY entity_id ORDER BY date) AS first_month
    FROM months
    WHERE real_rate_10y < 0
)
SELECT entity_id, first_month, max(date) AS last_month, count(*)::INTEGER AS month_count,
       avg(real_rate_10y) AS mean_real_rate, min(real_rate_10y) AS lowest_real_rate,
       first(date ORDER BY real_rate_10y, date) AS lowest_month, bool_or(is_latest) AS ongoing
FROM negative
GROUP BY entity_id, first_month
