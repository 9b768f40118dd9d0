-- The greatest value of each entity, series and date; null if there are only nulls.
SELECT entity_id, series_id, date, max(value) AS value
FROM observations
WHERE date IS NOT NULL AND series_id IS NOT NULL
GROUP BY ALL
