WITH bucketed AS (
    SELECT *, (24 * (date - min(date) OVER series)
               // (max(date) OVER series - min(date) OVER series + 1))::INTEGER AS bucket_no
    FROM {{daily_points}}
    WINDOW series AS (PARTITION BY entity_id, series_id)
)
SELECT * FROM bucketed
WINDOW bucket AS (PARTITION BY entity_id, series_id, bucket_no)
QUALIFY 1 IN (row_number() OVER (bucket ORDER BY date), row_number() OVER (bucket ORDER BY date DESC),
              row_number() OVER (bucket ORDER BY value, date),
              row_number() OVER (bucket ORDER BY value DESC, date))
