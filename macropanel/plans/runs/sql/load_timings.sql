WITH parts AS (
    SELECT regexp_extract(message,
               '^\[query:([^\]]*)\] Completed in (\d+\.\d)s — (\d{1,3}(?:,\d{3})*) rows \((flight|http)\)$',
               ['name', 'seconds', 'size', 'transport']) AS part
    FROM {{log_lines}}
    WHERE type = 'log'
), loads AS (
    SELECT part.name AS target_name, part.transport AS transport,
           try_cast(part.seconds AS DOUBLE) AS seconds, try_cast(replace(part.size, ',', '') AS BIGINT) AS size
    FROM parts
    WHERE part.transport <> ''
)
SELECT target_name, transport, count(*) AS load_count, sum(size)::BIGINT AS total_rows,
       count(*) FILTER (size = 0) AS empty_loads,
       count(*) FILTER (size = 1000 AND transport = 'http') AS capped_loads,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM loads
GROUP BY target_name, transport
