-- Every record of every readable response, still as JSON.
WITH listed AS (
    SELECT response_id, entity_id, target_name, json_extract(document, '$.rows[*]') AS records
    FROM {{response_documents}}
    WHERE json_type(document, '$.rows') = 'ARRAY'
), numbered AS (
    SELECT response_id, entity_id, target_name,
           unnest(range(len(records)))::INTEGER AS row_no, unnest(records) AS record
    FROM listed
)
SELECT * FROM numbered WHERE json_type(record) = 'OBJECT'
