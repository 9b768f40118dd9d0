WITH judged AS (
    SELECT request_id, user_id, requested_at,
           CASE WHEN verdict <> 'ok' THEN verdict
                WHEN size_bytes > coalesce(max_bytes, 10737418240) THEN 'too_large' END AS refusal,
           if(refusal IS NULL, 'home/' || user_id || '/' || filename, NULL) AS destination
    FROM fetch_requests
    JOIN {{screen_urls}} USING (request_id)
    JOIN {{landing_names}} USING (request_id)
)
SELECT request_id, user_id,
       coalesce(refusal, if(row_number() OVER rivals = 1, 'stored', 'overwritten')) AS outcome,
       destination
FROM judged
WINDOW rivals AS (PARTITION BY destination ORDER BY requested_at DESC, request_id DESC)
