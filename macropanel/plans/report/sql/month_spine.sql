SELECT entity_id, unnest(generate_series(DATE '2010-01-01', latest_date, INTERVAL 1 MONTH))::DATE AS month
FROM {{latest_date}}
