SELECT entity_id, date, series_id, value,
       CASE WHEN date IS NULL THEN 'no_date'
            WHEN unit IS NULL THEN 'unknown_series'
            WHEN kind IS NULL THEN 'unknown_entity'
            WHEN value IS NULL THEN 'no_value'
            WHEN unit = 'index' AND value <= 0 THEN 'not_positive'
            WHEN rank() OVER rivals > 1 THEN 'superseded'
            WHEN row_number() OVER rivals > 1 THEN 'repeat' END AS reason
FROM observations
LEFT JOIN series_catalog USING (series_id)
LEFT JOIN entities USING (entity_id)
WINDOW rivals AS (PARTITION BY entity_id, series_id, date ORDER BY value DESC NULLS LAST)
QUALIFY reason IS NOT NULL
