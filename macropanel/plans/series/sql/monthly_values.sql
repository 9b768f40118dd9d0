SELECT entity_id, series_id, month, month_value AS value
FROM {{resample_last}}
WHERE month_value IS NOT NULL
