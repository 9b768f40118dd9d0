SELECT 'fisher_gap' AS dataset, entity_id, date, NULL::VARCHAR AS product,
       dgs10, inflation_yoy, real_rate_10y
FROM {{fisher_gap}}
UNION ALL BY NAME SELECT 'deposit_vs_loan' AS dataset, * FROM {{deposit_vs_loan}}
UNION ALL BY NAME SELECT 'trend' AS dataset, * FROM {{rate_trend}}
UNION ALL BY NAME SELECT 'kpis' AS dataset, * FROM {{kpis}}
