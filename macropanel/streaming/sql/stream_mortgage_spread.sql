WITH releases AS (
    SELECT * FROM {{distinct_updates}} WHERE NOT withdrawn AND value IS NOT NULL
)
SELECT m.update_id, m.entity_id, m.date, m.value AS mortgage_rate,
       y.update_id AS yield_update_id, m.value - y.value AS spread
FROM (SELECT * FROM releases WHERE series_id = 'MORTGAGE30US') AS m
LEFT JOIN (SELECT * FROM releases WHERE series_id = 'DGS10') AS y
  ON y.entity_id = m.entity_id AND y.date <= m.date
 AND y.published_at BETWEEN m.published_at - INTERVAL 7 DAYS AND m.published_at
QUALIFY row_number() OVER (PARTITION BY m.update_id
                           ORDER BY y.date DESC, y.published_at DESC, y.update_id DESC) = 1
