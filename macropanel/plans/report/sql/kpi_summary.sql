SELECT entity_id, last_observation_date::VARCHAR AS last_obs,
       printf('%.2f', current_dgs10) AS nominal_10y,
       printf('%.2f', current_inflation_yoy) AS inflation_yoy,
       printf('%.2f', current_real_rate_10y) AS real_rate_10y,
       ifnull(printf('%.2f', deposit_loan_gap_pct), 'N/A') AS deposit_loan_gap
FROM {{kpis}}
