SELECT entity_id, series_id, days.date, points.value AS filled_value, points.date AS source_date
FROM {{daily_values}} AS days
ASOF LEFT JOIN {{daily_points}} AS points USING (entity_id, series_id, date)
