SELECT entity_id, count(*) AS month_count,
       covar_pop(dgs10, inflation_yoy) / var_pop(inflation_yoy) AS slope,
       avg(dgs10) - slope * avg(inflation_yoy) AS intercept,
       if(count(DISTINCT dgs10) > 1, corr(dgs10, inflation_yoy) ** 2, NULL) AS r_squared
FROM {{real_rate_metrics}}
GROUP BY entity_id
HAVING count(*) >= 24 AND stddev(inflation_yoy) > 1e-9
