SELECT kind, series_id, year(month)::INTEGER AS calendar_year, title,
       count(DISTINCT entity_id) AS entity_count, count(*) AS value_count, avg(value) AS mean_value
FROM {{monthly_values}}
JOIN entities USING (entity_id)
JOIN series_catalog USING (series_id)
GROUP BY ALL
