WITH ledger AS (
    SELECT 'snapshot' AS origin, entity_id, date, series_id, value FROM observations
    UNION ALL
    SELECT 'feed', entity_id, date, series_id, value FROM {{distinct_updates}} WHERE NOT withdrawn
)
SELECT origin, series_id, count(*) AS row_count, count(value) AS value_count,
       count(DISTINCT entity_id) AS entity_count, min(date) AS first_date, max(date) AS last_date
FROM ledger
GROUP BY ALL
