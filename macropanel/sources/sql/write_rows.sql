SELECT batch_id, row_no, dataset, entity_id, date, series_id, value, note FROM {{unnest_json_rows}}
