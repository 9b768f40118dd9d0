SELECT entity_id, series_id, date, value, update_id, published_at
FROM {{newest_updates}}
WHERE NOT withdrawn
