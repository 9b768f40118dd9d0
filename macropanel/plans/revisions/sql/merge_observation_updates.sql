SELECT entity_id, series_id, date, if(update_id IS NULL, stored.value, newest.value) AS value, update_id
FROM {{daily_values}} AS stored
FULL JOIN {{newest_updates}} AS newest USING (entity_id, series_id, date)
WHERE withdrawn IS NOT TRUE
