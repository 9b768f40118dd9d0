SELECT entity_id, date, mortgage30us - mmnrnj AS deposit_loan_gap FROM {{monthly_panel}}
