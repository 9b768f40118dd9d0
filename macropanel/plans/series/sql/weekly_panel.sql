WITH points AS (
    SELECT entity_id, series_id, date, max(value) AS value
    FROM {{load_query}}
    WHERE value IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT entity_id, unnest(generate_series(min(date), max(date) + 6, INTERVAL 1 DAY))::DATE AS date
    FROM points
    GROUP BY entity_id
), cells AS (
    SELECT entity_id, date, unnest(['DGS10', 'CPIAUCSL', 'FEDFUNDS', 'MORTGAGE30US', 'MMNRNJ']) AS series_id
    FROM days
    WHERE isodow(date) = 5
), fresh AS (
    SELECT entity_id, series_id, cells.date AS week_end,
           if(cells.date - points.date <= 92, value, NULL) AS value
    FROM cells ASOF LEFT JOIN points USING (entity_id, series_id, date)
)
SELECT entity_id, week_end,
       any_value(value) FILTER (series_id = 'DGS10') AS dgs10,
       any_value(value) FILTER (series_id = 'CPIAUCSL') AS cpiaucsl,
       any_value(value) FILTER (series_id = 'FEDFUNDS') AS fedfunds,
       any_value(value) FILTER (series_id = 'MORTGAGE30US') AS mortgage30us,
       any_value(value) FILTER (series_id = 'MMNRNJ') AS mmnrnj
FROM fresh
GROUP BY ALL
