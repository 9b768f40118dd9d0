SELECT entity_id, date, real_rate_10y, mortgage30us AS mortgage_nominal, mmnrnj AS deposit_nominal
FROM {{latest_metrics}}
