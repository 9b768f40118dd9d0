-- Distinct log lines with the fields of those that are events.
WITH lines AS (
    SELECT run_id, line_no,
           CASE WHEN json_valid(line_text)
                THEN CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text::JSON END END AS event
    FROM (SELECT DISTINCT * FROM run_logs)
), typed AS (
    SELECT *, event ->> '$.type' AS type,
           CASE type WHEN 'payload' THEN event -> '$.data.progress_pct'
                     WHEN 'progress' THEN event -> '$.pct' END AS pct_cell,
           if(type = 'payload', json_extract(event, '$.data.progress_message'),
              json_extract(event, '$.message')) AS message_cell
    FROM lines
)
SELECT run_id, line_no, event, event IS NOT NULL AS is_event, type,
       if(json_type(pct_cell) IN ('BIGINT', 'UBIGINT'), try_cast(pct_cell AS INTEGER), NULL) AS pct,
       if(json_type(message_cell) = 'VARCHAR', message_cell ->> '$', NULL) AS message,
       if(regexp_full_match(event ->> '$.ts', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
          try_strptime(event ->> '$.ts', '%Y-%m-%d %H:%M:%S'), NULL) AS logged_at,
       coalesce(type = 'status' AND (event ->> '$.state') = 'complete', false) AS finished
FROM typed
