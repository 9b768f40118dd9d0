WITH payloads AS (
    SELECT * FROM {{log_lines}} WHERE type = 'payload'
), cells AS (
    SELECT run_id, 'input' AS role, unnest(json_extract(event, '$.data.lineage.inputs[*]')) AS cell
    FROM payloads
    UNION ALL
    SELECT run_id, 'output', unnest(json_extract(event, '$.data.lineage.outputs[*]'))
    FROM payloads
)
SELECT DISTINCT run_id, role, cell ->> '$' AS name FROM cells WHERE json_type(cell) = 'VARCHAR'
