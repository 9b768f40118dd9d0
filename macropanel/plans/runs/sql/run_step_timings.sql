WITH steps AS (
    SELECT pct, date_diff('second', logged_at, lead(logged_at) OVER (PARTITION BY run_id ORDER BY line_no))
                    AS seconds
    FROM {{log_lines}}
    WHERE logged_at IS NOT NULL AND (pct IS NOT NULL OR finished)
)
SELECT pct, count(*) AS step_count, count(*) - count(seconds) AS stalled_count,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM steps
WHERE pct IS NOT NULL
GROUP BY pct
