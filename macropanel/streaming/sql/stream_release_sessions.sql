WITH paused AS (
    SELECT *, published_at - lag(published_at) OVER (PARTITION BY entity_id ORDER BY published_at) AS pause
    FROM {{distinct_updates}}
), placed AS (
    SELECT *, max(if(pause <= INTERVAL 30 MINUTES, NULL, published_at))
                  OVER (PARTITION BY entity_id ORDER BY published_at) AS started_at
    FROM paused
)
SELECT entity_id, started_at, max(published_at) AS ended_at, count(*) AS update_count,
       count(DISTINCT series_id) AS series_count, min(date) AS earliest_date
FROM placed
GROUP BY entity_id, started_at
