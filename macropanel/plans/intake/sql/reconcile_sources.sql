WITH fetched AS (
    SELECT entity_id, series_id, date, max(value) AS value
    FROM {{read_json_records}}
    WHERE date IS NOT NULL AND series_id IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT entity_id, series_id,
           CASE WHEN fetched.date IS NULL THEN 'stored' WHEN stored.date IS NULL THEN 'fetched'
                WHEN fetched.value IS DISTINCT FROM stored.value THEN 'differing' ELSE 'matching' END
               AS finding
    FROM fetched FULL JOIN {{daily_values}} AS stored USING (entity_id, series_id, date)
    WINDOW series AS (PARTITION BY entity_id, series_id)
    QUALIFY date BETWEEN min(fetched.date) OVER series AND max(fetched.date) OVER series
)
SELECT entity_id, series_id,
       count(*) FILTER (finding = 'matching') AS matching,
       count(*) FILTER (finding = 'differing') AS differing,
       count(*) FILTER (finding = 'fetched') AS only_fetched,
       count(*) FILTER (finding = 'stored') AS only_stored
FROM compared
GROUP BY entity_id, series_id
