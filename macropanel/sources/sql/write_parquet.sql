SELECT * FROM {{daily_points}}
