SELECT *, first(value) OVER (PARTITION BY entity_id, series_id, last_day(date)
                             ORDER BY date DESC, value DESC NULLS LAST) AS month_value
FROM {{load_query}}
