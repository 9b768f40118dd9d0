SELECT entity_id, date, series_id, value
FROM observations
WHERE date >= DATE '2010-01-01'
  AND series_id IN ('DGS10', 'CPIAUCSL', 'FEDFUNDS', 'MORTGAGE30US', 'MMNRNJ')
