-- Each response with its body as JSON, or null unless that is one complete object.
SELECT response_id, entity_id, target_name,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END
           AS document
FROM query_responses
