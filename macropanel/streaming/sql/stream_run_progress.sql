SELECT run_id, count(*) AS line_count,
       last(pct ORDER BY line_no) FILTER (pct IS NOT NULL) AS last_pct,
       last(message ORDER BY line_no) FILTER (pct IS NOT NULL) AS last_message,
       bool_or(finished) AS finished
FROM {{log_lines}}
GROUP BY run_id
