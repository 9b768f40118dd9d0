WITH members AS (
    SELECT target_name, response_id, row_no,
           unnest(json_keys(record)) AS field, unnest(json_extract(record, '$.*')) AS cell
    FROM {{response_objects}}
)
SELECT target_name, response_id, row_no, field, inferred_type,
       if(inferred_type = 'boolean', try_cast(cell AS BOOLEAN), NULL) AS boolean_value,
       if(inferred_type = 'bigint', try_cast(cell AS BIGINT), NULL) AS bigint_value,
       if(inferred_type = 'double', try_cast(cell AS DOUBLE), NULL) AS double_value,
       if(inferred_type = 'date', try_cast(cell ->> '$' AS DATE), NULL) AS date_value,
       if(inferred_type = 'string', cell ->> '$', NULL) AS string_value,
       if(inferred_type = 'json', cell::VARCHAR, NULL) AS json_value
FROM members JOIN {{infer_json_types}} USING (target_name, field)
WHERE json_type(cell) != 'NULL' AND (inferred_type != 'bigint' OR bigint_value IS NOT NULL)
