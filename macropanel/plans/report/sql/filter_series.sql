SELECT * FROM observations
WHERE series_id IN ('DGS10', 'CPIAUCSL', 'FEDFUNDS', 'MORTGAGE30US', 'MMNRNJ')
