SELECT entity_id, month, series_id, last_date, month_value
FROM {{month_spine}} LEFT JOIN {{report_months}} USING (entity_id, month)
