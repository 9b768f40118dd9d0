WITH paths AS (
    SELECT request_id, override_name,
           regexp_replace(regexp_split_to_array(url, '[?#]')[1],
                          '^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/]*)?', '') AS path
    FROM {{tidy_requests}}
), names AS (
    SELECT request_id,
           coalesce(nullif(override_name, ''),
                    nullif(split_part(string_split(path, '/')[-1], ';', 1), ''), 'downloaded') AS name
    FROM paths
)
SELECT request_id,
       if(name LIKE '.%', 'downloaded_', '') || regexp_replace(ltrim(name, '.'), '[^\w.-]', '_', 'g')
           AS filename
FROM names
