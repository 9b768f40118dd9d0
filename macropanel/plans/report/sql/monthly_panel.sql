SELECT entity_id, month AS date,
       last_value(dgs10 IGNORE NULLS) OVER past AS dgs10,
       last_value(cpiaucsl IGNORE NULLS) OVER past AS cpiaucsl,
       last_value(fedfunds IGNORE NULLS) OVER past AS fedfunds,
       last_value(mortgage30us IGNORE NULLS) OVER past AS mortgage30us,
       last_value(mmnrnj IGNORE NULLS) OVER past AS mmnrnj
FROM {{pivot_series}}
WINDOW past AS (PARTITION BY entity_id ORDER BY month)
