SELECT entity_id, series_id, date_trunc('quarter', date)::DATE AS quarter_start,
       first(value ORDER BY date) AS open_value, last(value ORDER BY date) AS close_value,
       min(value) AS low_value, max(value) AS high_value, avg(value) AS mean_value,
       count(*) AS point_count
FROM {{daily_points}}
GROUP BY ALL
