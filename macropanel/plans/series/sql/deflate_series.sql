WITH points AS {{daily_points}},
prices AS (
    SELECT entity_id, date, value AS price FROM points WHERE series_id = 'CPIAUCSL' AND value > 0
), latest AS (
    SELECT entity_id, arg_max(price, date) AS price_now FROM prices GROUP BY entity_id
), money AS (
    SELECT points.* FROM points JOIN series_catalog USING (series_id) WHERE unit = 'currency'
)
SELECT entity_id, series_id, money.date, value AS nominal_value, price AS price_then,
       value * price_now / price AS real_value
FROM money
ASOF LEFT JOIN prices USING (entity_id, date)
LEFT JOIN latest USING (entity_id)
