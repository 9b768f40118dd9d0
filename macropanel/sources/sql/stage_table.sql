SELECT * FROM {{monthly_values}}
