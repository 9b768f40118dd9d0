SELECT run_id, start_date,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}')
            THEN try_cast(start_date AS DATE) END AS parsed_date,
       left(parsed_date::VARCHAR, 8) || '01' AS month_text
FROM report_runs
