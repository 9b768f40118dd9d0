WITH sized AS (
    SELECT response_id,
           CASE WHEN document IS NOT NULL
                THEN coalesce(json_array_length(document, '$.rows'), 0) END::INTEGER AS row_count,
           CASE WHEN document IS NOT NULL
                THEN coalesce(json_array_length(document, '$.columns'), 0) END::INTEGER AS column_count
    FROM {{response_documents}}
)
SELECT response_id,
       CASE WHEN row_count IS NULL THEN 'malformed' WHEN row_count = 0 THEN 'empty'
            WHEN row_count = 1000 THEN 'at_cap' ELSE 'ok' END AS status,
       row_count, column_count
FROM sized
