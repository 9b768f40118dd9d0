SELECT entity_id, series_id, month, month_value,
       ifnull(month_value, lag(month_value) OVER (PARTITION BY entity_id, series_id ORDER BY month))
           AS value
FROM {{report_months}}
