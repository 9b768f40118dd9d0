WITH products AS (
    SELECT entity_id, inflation_yoy,
           unnest(['mortgage_30y', 'deposit_savings']) AS product,
           unnest([mortgage30us, mmnrnj]) AS nominal_yield
    FROM {{latest_metrics}}
)
SELECT entity_id, product, nominal_yield, nominal_yield - inflation_yoy AS real_yield
FROM products
WHERE nominal_yield IS NOT NULL
