-- Every run gets its own copy of its entity's observations, and a full report on them.
WITH runs AS (
    SELECT run_id, entity_id, if(report_runs.start_date IS NULL, DATE '2010-01-01', parsed_date) AS start
    FROM report_runs JOIN {{date_text}} USING (run_id)
), copies AS (
    SELECT run_id AS entity_id, date, series_id, value
    FROM runs JOIN observations USING (entity_id)
    WHERE date >= start
), reports AS (
    WITH observations AS (SELECT * FROM copies)
    SELECT entity_id AS run_id, min(date) AS first_month, max(date) AS last_observation_date,
           list(real_rate_10y ORDER BY date DESC) AS rates
    FROM {{real_rate_metrics}}
    GROUP BY entity_id
)
SELECT run_id,
       CASE WHEN start IS NULL THEN 'bad_start_date' WHEN rates IS NULL THEN 'empty' ELSE 'ok' END
           AS status,
       if(start IS NULL, NULL, coalesce(len(rates), 0)) AS valid_months,
       first_month, last_observation_date, rates[1] AS current_real_rate_10y,
       list_avg(rates[1:6]) - list_avg(rates[7:12]) AS trend_delta
FROM runs LEFT JOIN reports USING (run_id)
