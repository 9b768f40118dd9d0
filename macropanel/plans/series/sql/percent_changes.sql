WITH levels AS (
    SELECT entity_id, series_id, month, value
    FROM {{monthly_values}} JOIN series_catalog USING (series_id)
    WHERE unit IN ('index', 'currency')
), bases AS (
    SELECT entity_id, series_id, span, (month + to_months(span))::DATE AS month, value AS base
    FROM (SELECT *, unnest([1, 3, 12]) AS span FROM levels WHERE value > 0)
)
SELECT entity_id, series_id, month, value,
       any_value(100 * (value / base - 1)) FILTER (span = 1) AS change_1m,
       any_value(100 * (value / base - 1)) FILTER (span = 3) AS change_3m,
       any_value(100 * (value / base - 1)) FILTER (span = 12) AS change_12m
FROM levels LEFT JOIN bases USING (entity_id, series_id, month)
GROUP BY entity_id, series_id, month, value
