SELECT entity_id, date, dgs10 AS yield_10y, cpiaucsl AS price_index,
       mortgage30us AS mortgage_rate, mmnrnj AS deposit_yield
FROM {{monthly_panel}}
