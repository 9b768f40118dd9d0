WITH observations AS {{read_json_records}}
SELECT * FROM {{fisher_gap}}
