SELECT entity_id, real_rate_10y AS current_real_rate_10y, inflation_yoy AS current_inflation_yoy,
       dgs10 AS current_dgs10, mortgage30us - mmnrnj AS deposit_loan_gap_pct,
       date AS last_observation_date
FROM {{latest_metrics}}
