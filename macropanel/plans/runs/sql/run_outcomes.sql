SELECT run_id,
       CASE WHEN count(line_no) = 0 THEN 'no_log' WHEN bool_or(finished) THEN 'complete'
            ELSE 'unfinished' END AS state,
       count(*) FILTER (is_event) AS event_count, count(*) FILTER (NOT is_event) AS other_lines,
       arg_max(pct, line_no) FILTER (pct IS NOT NULL) AS last_pct,
       floor(epoch(max(logged_at) - submitted_at))::BIGINT AS elapsed_seconds
FROM report_runs LEFT JOIN {{log_lines}} USING (run_id)
GROUP BY run_id, submitted_at
