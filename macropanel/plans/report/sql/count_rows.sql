SELECT count(*) AS row_count FROM {{load_query}}
