WITH used AS (
    SELECT entity_id, series_id, month, value, month(month) AS season
    FROM {{monthly_values}} JOIN series_catalog USING (series_id)
    WHERE value > 0 AND cadence = 'monthly' AND unit IN ('index', 'currency')
), centred AS (
    SELECT entity_id, series_id, (month + to_months(shift::INTEGER))::DATE AS month,
           sum(if(abs(shift) = 6, value / 2, value)) / 12 AS level
    FROM (SELECT *, unnest(range(-6, 7)) AS shift FROM used)
    GROUP BY 1, 2, 3
    HAVING count(*) = 13
), seasons AS (
    SELECT entity_id, series_id, season, avg(value / level) AS ratio
    FROM used JOIN centred USING (entity_id, series_id, month)
    GROUP BY ALL
), factors AS (
    SELECT entity_id, series_id, season, ratio / avg(ratio) OVER series AS seasonal_factor
    FROM seasons
    WINDOW series AS (PARTITION BY entity_id, series_id)
    QUALIFY count(*) OVER series = 12
)
SELECT entity_id, series_id, month, value, seasonal_factor, value / seasonal_factor AS adjusted_value
FROM used JOIN factors USING (entity_id, series_id, season)
