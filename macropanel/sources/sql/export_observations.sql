SELECT year(date)::INTEGER AS calendar_year, series_id, count(*) AS row_count,
       count(value) AS value_count, min(value) AS min_value, max(value) AS max_value,
       sum(value) AS value_sum
FROM observations
GROUP BY ALL
