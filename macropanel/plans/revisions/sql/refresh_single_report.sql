WITH newest AS (
    SELECT * FROM observation_updates
    QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY published_at DESC, update_id DESC) = 1
), updated AS (
    SELECT date, series_id, value FROM observations ANTI JOIN newest USING (series_id, date)
    UNION ALL
    SELECT date, series_id, value FROM newest WHERE NOT withdrawn
)
SELECT * FROM (
    WITH observations AS (SELECT * FROM updated)
    SELECT * FROM {{publish_single_report}}
)
