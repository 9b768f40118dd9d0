SELECT entity_id, series_id, make_date(year(date), month(date), 1) AS month,
       date AS last_date, value AS month_value
FROM {{daily_values}}
QUALIFY date = max(date) OVER (PARTITION BY entity_id, series_id, last_day(date))
