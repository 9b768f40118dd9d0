WITH prices AS (
    SELECT * FROM {{monthly_values}} WHERE series_id = 'CPIAUCSL'
), inflation AS (
    SELECT now.entity_id, now.month AS inflation_month, 100 * (now.value / base.value - 1) AS inflation_yoy
    FROM prices AS now
    JOIN prices AS base ON base.entity_id = now.entity_id AND base.month + INTERVAL 1 YEAR = now.month
    WHERE base.value > 0
), yields AS (
    SELECT entity_id, date, value AS dgs10, date_trunc('month', date)::DATE AS month
    FROM {{daily_points}}
    WHERE series_id = 'DGS10'
)
SELECT yields.entity_id, date, dgs10, inflation_month, inflation_yoy, dgs10 - inflation_yoy AS real_rate_10y
FROM yields
ASOF LEFT JOIN inflation ON inflation.entity_id = yields.entity_id AND month > inflation_month
