-- Address ranges are matched as text here, where the Spark code compares numbers.
WITH authorities AS (
    SELECT request_id, regexp_matches(url, '^[Hh][Tt][Tt][Pp][Ss]?:') AS is_web,
           lower(string_split(regexp_extract(url, '^\w+://([^/?#]*)', 1), '@')[-1]) AS authority
    FROM {{tidy_requests}}
), requests AS (
    SELECT request_id, is_web,
           nullif(CASE WHEN NOT is_web THEN '' WHEN authority LIKE '[%' THEN split_part(authority[2:], ']', 1)
                       ELSE split_part(authority, ':', 1) END, '') AS host
    FROM authorities
), texts AS (
    SELECT text, '((25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)' AS quad,
           regexp_replace(regexp_replace(text, ':' || quad || '$', ':0:0'), '[0-9a-fA-F]{1,4}', '0', 'g')
               AS shape
    FROM (SELECT host AS text FROM requests UNION SELECT address FROM host_addresses)
), addresses AS (
    SELECT text,
           CASE WHEN regexp_full_match(text, quad)
                THEN NOT regexp_matches(text, '^(0|10|127|169\.254|172\.(1[6-9]|2\d|3[01])|192\.0\.[02]'
                    || '|192\.168|198\.1[89]|198\.51\.100|203\.0\.113|22[4-9]|2[3-5]\d)\.')
                WHEN shape = '0:0:0:0:0:0:0:0'
                  OR regexp_full_match(shape, '(0(:0)*)?::(0(:0)*)?') AND len(replace(shape, ':', '')) < 8
                THEN regexp_matches(text, '^[23]\w{3}:') AND NOT regexp_matches(lower(text),
                    '^(2001:(0?[01]\w\w|\w{0,2}|0?db8)|2002|3fff:(0\w{3}|\w{0,3})):')
           END AS is_public
    FROM texts
), resolved AS (
    SELECT host, bool_and(coalesce(is_public, false)) AS all_public
    FROM host_addresses JOIN addresses ON text = address
    GROUP BY host
)
SELECT request_id, host,
       CASE WHEN NOT is_web THEN 'bad_scheme' WHEN host IS NULL THEN 'no_host'
            WHEN coalesce(is_public, all_public) THEN 'ok'
            WHEN NOT coalesce(is_public, all_public) THEN 'non_public' ELSE 'unresolved' END AS verdict
FROM requests LEFT JOIN resolved USING (host) LEFT JOIN addresses ON text = host
