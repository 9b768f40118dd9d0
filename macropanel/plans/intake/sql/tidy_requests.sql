SELECT * REPLACE (ltrim(regexp_replace(coalesce(url, ''), '[\t\r\n]', '', 'g'), ' ') AS url)
FROM fetch_requests
