WITH sizes AS (
    SELECT entity_id, series_id, date_trunc('month', date)::DATE AS month, count(*) AS row_count
    FROM observations
    GROUP BY ALL
)
SELECT * FROM {{resample_last}} JOIN sizes USING (entity_id, series_id, month)
