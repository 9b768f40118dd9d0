SELECT * FROM {{daily_values}} WHERE value IS NOT NULL
