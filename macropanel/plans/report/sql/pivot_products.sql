SELECT entity_id, mortgage30us AS mortgage_nominal, mmnrnj AS deposit_nominal
FROM {{latest_metrics}}
WHERE coalesce(mortgage30us, mmnrnj) IS NOT NULL
