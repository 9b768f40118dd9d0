WITH delays AS (
    SELECT *, floor(epoch(received_at - published_at))::BIGINT AS delay FROM {{distinct_updates}}
)
SELECT series_id, published_at::DATE AS published_day, count(*) AS update_count,
       count(*) FILTER (withdrawn) AS withdrawn_count, count(*) FILTER (delay > 3600) AS late_count,
       max(delay) AS max_delay_seconds
FROM delays
GROUP BY ALL
