SELECT *, 100 * (cpiaucsl / cpi_lag_12 - 1) AS inflation_yoy,
       dgs10 - inflation_yoy AS real_rate_10y,
       mortgage30us - inflation_yoy AS real_mortgage_30y,
       mmnrnj - inflation_yoy AS real_deposit_yield
FROM {{filter_valid}}
