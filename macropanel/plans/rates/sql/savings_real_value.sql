WITH saving AS (
    SELECT * FROM {{monthly_panel}}
    QUALIFY date >= min(date) FILTER (mmnrnj IS NOT NULL AND cpiaucsl > 0) OVER (PARTITION BY entity_id)
), balances AS (
    SELECT entity_id, date,
           100 * coalesce(product(1 + mmnrnj / 1200)
                          OVER (past ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS nominal_balance,
           if(cpiaucsl > 0, nominal_balance * first(cpiaucsl) OVER past / cpiaucsl, NULL) AS real_balance
    FROM saving
    WINDOW past AS (PARTITION BY entity_id ORDER BY date)
)
SELECT *, 100 * (real_balance / max(real_balance) OVER (PARTITION BY entity_id ORDER BY date) - 1)
              AS drawdown_pct
FROM balances
