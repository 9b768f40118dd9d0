WITH ranked AS (
    SELECT entity_id, date, real_rate_10y, count(*) OVER (PARTITION BY date) AS peer_count,
           rank() OVER (PARTITION BY date ORDER BY real_rate_10y DESC) AS rate_rank
    FROM {{real_rate_metrics}}
)
SELECT now.*, earlier.rate_rank - now.rate_rank AS places_gained
FROM ranked AS now
LEFT JOIN ranked AS earlier
  ON earlier.entity_id = now.entity_id AND earlier.date + INTERVAL 1 MONTH = now.date
