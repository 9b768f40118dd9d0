WITH ends AS (
    SELECT entity_id, series_id, max(date) AS last_date, arg_max(value, date) AS last_value
    FROM {{daily_points}}
    GROUP BY ALL
), entity_ends AS (
    SELECT entity_id, max(date) AS entity_last_date FROM {{daily_values}} GROUP BY entity_id
)
SELECT *, (entity_last_date - last_date)::INTEGER AS days_behind,
       date_diff('month', last_date, entity_last_date)::INTEGER AS months_behind
FROM ends JOIN entity_ends USING (entity_id)
