-- The keyed report over observations that all belong to one entity.
WITH pooled AS (SELECT 0 AS entity_id, date, series_id, value FROM observations),
report AS (
    WITH observations AS (SELECT * FROM pooled)
    SELECT * EXCLUDE (entity_id) FROM {{publish_report}}
)
SELECT * FROM report
UNION ALL BY NAME
SELECT 'trend' AS dataset, 'down' AS trend_direction WHERE NOT EXISTS (SELECT * FROM report)
