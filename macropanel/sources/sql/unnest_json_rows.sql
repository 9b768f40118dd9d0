WITH listed AS (
    SELECT batch_id, dataset, column_names,
           CASE WHEN json_valid(rows_json) THEN json_extract(rows_json, '$[*]') END AS inner_rows
    FROM row_batches
), numbered AS (
    SELECT batch_id, dataset, column_names,
           unnest(range(len(inner_rows)))::INTEGER AS row_no, unnest(inner_rows) AS inner_row
    FROM listed
    WHERE list_bool_and([coalesce(json_type(element) = 'ARRAY', false) FOR element IN inner_rows])
), named AS (
    SELECT batch_id, dataset, row_no, json_extract(inner_row, '$[*]') AS cells,
           cells[list_position(column_names, 'entity_id')] AS entity_cell,
           cells[list_position(column_names, 'date')] AS date_cell,
           cells[list_position(column_names, 'series_id')] AS series_cell,
           cells[list_position(column_names, 'value')] AS value_cell,
           cells[list_position(column_names, 'note')] AS note_cell
    FROM numbered
)
SELECT batch_id, dataset, row_no,
       CASE WHEN regexp_full_match(entity_cell ->> '$', '[+-]?\d+')
            THEN try_cast(entity_cell ->> '$' AS BIGINT) END AS entity_id,
       CASE WHEN regexp_full_match(date_cell ->> '$', '\d{4}-\d{2}-\d{2}')
            THEN try_cast(date_cell ->> '$' AS DATE) END AS date,
       CASE WHEN json_type(series_cell) = 'VARCHAR' THEN series_cell ->> '$' END AS series_id,
       CASE WHEN json_type(value_cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(value_cell ->> '$', '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(value_cell ->> '$' AS DOUBLE) END AS value,
       CASE WHEN json_type(note_cell) = 'VARCHAR' THEN note_cell ->> '$' END AS note
FROM named
