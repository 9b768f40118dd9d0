-- Every cutoff gets its own updated copy of the observations, and a full report on them.
WITH cutoffs AS (
    SELECT DISTINCT last_day(published_at) + 1 AS cutoff FROM observation_updates
), known AS (
    SELECT * FROM observation_updates JOIN cutoffs ON published_at < cutoff
    QUALIFY row_number() OVER (PARTITION BY cutoff, entity_id, series_id, date
                               ORDER BY published_at DESC, update_id DESC) = 1
), copies AS (
    SELECT cutoff, entity_id, date, series_id, value
    FROM (SELECT *, unnest((SELECT list(cutoff) FROM cutoffs)) AS cutoff FROM observations)
    ANTI JOIN known USING (cutoff, entity_id, series_id, date)
    UNION ALL
    SELECT cutoff, entity_id, date, series_id, value FROM known WHERE NOT withdrawn
), reports AS (
    WITH observations AS (
        SELECT {cutoff: cutoff, id: entity_id} AS entity_id, date, series_id, value FROM copies
    )
    SELECT entity_id AS panel, * EXCLUDE (entity_id) FROM {{latest_metrics}}
)
SELECT panel.cutoff AS cutoff, panel.id AS entity_id, date AS last_observation_date,
       inflation_yoy, real_rate_10y
FROM reports
