SELECT update_id, entity_id, series_id, date,
       lag(value) OVER (PARTITION BY entity_id, series_id, date ORDER BY published_at, update_id)
           AS previous_value,
       value
FROM {{distinct_updates}}
WHERE NOT withdrawn AND value IS NOT NULL
QUALIFY abs(value - previous_value) > 0.005::DOUBLE * abs(previous_value)
