SELECT entity_id, date, dgs10 - fedfunds AS term_spread, mortgage30us - dgs10 AS mortgage_spread,
       mortgage30us - mmnrnj AS deposit_loan_gap, fedfunds - inflation_yoy AS real_policy_rate,
       if(cpiaucsl > 0, 100 * ((100 + dgs10) / (100 + inflation_yoy) - 1), NULL) AS compounded_real_rate
FROM {{real_rate_metrics}}
