WITH updated AS {{merge_observation_updates}},
earlier AS {{fisher_gap}},
later AS (
    WITH observations AS (SELECT * FROM updated)
    SELECT * FROM {{fisher_gap}}
)
SELECT entity_id, date,
       CASE WHEN earlier.real_rate_10y IS NULL THEN 'added'
            WHEN later.real_rate_10y IS NULL THEN 'removed' ELSE 'revised' END AS change,
       earlier.real_rate_10y AS old_real_rate, later.real_rate_10y AS new_real_rate
FROM earlier FULL JOIN later USING (entity_id, date)
WHERE (abs(new_real_rate - old_real_rate) > 1e-9) IS NOT FALSE
