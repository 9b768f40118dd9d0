WITH used AS (
    SELECT entity_id, date AS last_observation_date, series_id, month, last_date
    FROM {{latest_metrics}} JOIN {{report_months}} USING (entity_id)
    WHERE month <= date AND month_value IS NOT NULL
)
SELECT entity_id, last_observation_date,
       max(last_date) FILTER (series_id = 'DGS10') AS yield_date,
       max(last_date) FILTER (series_id = 'CPIAUCSL') AS price_date,
       max(last_date) FILTER (series_id = 'MORTGAGE30US') AS mortgage_date,
       max(last_date) FILTER (series_id = 'MMNRNJ') AS deposit_date,
       max(last_date) FILTER (series_id = 'CPIAUCSL' AND month + INTERVAL 1 YEAR <= last_observation_date)
           AS base_date,
       date_diff('month', base_date, price_date)::INTEGER AS inflation_span_months
FROM used
GROUP BY entity_id, last_observation_date
