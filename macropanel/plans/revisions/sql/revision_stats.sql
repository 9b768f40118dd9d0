WITH keys AS (
    SELECT series_id,
           last(value ORDER BY published_at, update_id) - first(value ORDER BY published_at, update_id)
               AS revision,
           (epoch_us(max(published_at)) - epoch_us(min(published_at))) / 86400e6 AS days
    FROM observation_updates
    WHERE NOT withdrawn AND value IS NOT NULL
    GROUP BY entity_id, series_id, date
)
SELECT series_id, count(*) AS key_count, count(nullif(revision, 0)) AS revised_count,
       avg(nullif(revision, 0)) AS mean_revision, avg(abs(nullif(revision, 0))) AS mean_abs_revision,
       max(abs(nullif(revision, 0))) AS max_abs_revision, avg(days) FILTER (revision <> 0) AS mean_days
FROM keys
GROUP BY series_id
