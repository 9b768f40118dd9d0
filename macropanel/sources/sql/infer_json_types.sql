WITH members AS (
    SELECT target_name, unnest(json_keys(record)) AS field, unnest(json_extract(record, '$.*')) AS cell
    FROM {{response_objects}}
), kinds AS (
    SELECT target_name, field,
           CASE coalesce(json_type(cell), 'NULL')
               WHEN 'NULL' THEN NULL
               WHEN 'BOOLEAN' THEN 'boolean'
               WHEN 'BIGINT' THEN 'bigint'
               WHEN 'UBIGINT' THEN 'bigint'
               WHEN 'DOUBLE' THEN 'double'
               WHEN 'VARCHAR' THEN if(regexp_full_match(cell ->> '$', '\d{4}-\d{2}-\d{2}')
                                      AND try_cast(cell ->> '$' AS DATE) IS NOT NULL, 'date', 'string')
               ELSE 'json'
           END AS kind
    FROM members
)
SELECT target_name, field, count(*) AS present_count, count(kind) AS filled_count,
       CASE WHEN count(kind) = 0 THEN 'unknown'
            WHEN min(kind) = max(kind) THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            WHEN bool_and(kind IN ('date', 'string')) THEN 'string'
            ELSE 'json' END AS inferred_type
FROM kinds
GROUP BY target_name, field
