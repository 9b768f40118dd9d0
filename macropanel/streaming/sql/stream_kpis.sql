SELECT * FROM {{kpis}}
