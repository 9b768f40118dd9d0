WITH changes AS (
    SELECT entity_id, series_id, date, value,
           value - lag(value) OVER (PARTITION BY entity_id, series_id ORDER BY date) AS change
    FROM {{daily_points}} JOIN series_catalog USING (series_id)
    WHERE unit = 'percent'
)
SELECT entity_id, series_id, date, count(*) OVER recent AS point_count,
       avg(value) OVER recent AS mean_value, stddev_samp(change) OVER recent AS volatility
FROM changes
WINDOW recent AS (PARTITION BY entity_id, series_id ORDER BY date RANGE INTERVAL 89 DAYS PRECEDING)
