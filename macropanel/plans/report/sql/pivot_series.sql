SELECT entity_id, month,
       any_value(month_value) FILTER (series_id = 'DGS10') AS dgs10,
       any_value(month_value) FILTER (series_id = 'CPIAUCSL') AS cpiaucsl,
       any_value(month_value) FILTER (series_id = 'FEDFUNDS') AS fedfunds,
       any_value(month_value) FILTER (series_id = 'MORTGAGE30US') AS mortgage30us,
       any_value(month_value) FILTER (series_id = 'MMNRNJ') AS mmnrnj
FROM {{align_to_spine}}
GROUP BY entity_id, month
