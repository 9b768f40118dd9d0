-- Every month within a catalogued series, with the nearest values at or before and at or after it.
WITH known AS (
    SELECT * FROM {{monthly_values}} SEMI JOIN series_catalog USING (series_id)
), calendar AS (
    SELECT entity_id, series_id,
           unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM known
    GROUP BY entity_id, series_id
)
SELECT c.*, a.month AS month_before, a.value AS value_before,
       b.month AS month_after, b.value AS value_after
FROM calendar AS c
ASOF JOIN known AS a ON a.entity_id = c.entity_id AND a.series_id = c.series_id AND c.month >= a.month
ASOF JOIN known AS b ON b.entity_id = c.entity_id AND b.series_id = c.series_id AND c.month <= b.month
