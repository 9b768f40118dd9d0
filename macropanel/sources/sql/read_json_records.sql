SELECT response_id, row_no, entity_id,
       CASE WHEN regexp_full_match(record ->> '$.date', '\d{4}-\d{2}-\d{2}')
            THEN try_cast(record ->> '$.date' AS DATE) END AS date,
       CASE WHEN json_type(record, '$.series_id') = 'VARCHAR'
            THEN record ->> '$.series_id' END AS series_id,
       CASE WHEN json_type(record, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(record ->> '$.value', '[+-]?(\d+\.?\d*|\.\d+)')
            THEN try_cast(record ->> '$.value' AS DOUBLE) END AS value
FROM {{response_objects}}
