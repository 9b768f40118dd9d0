WITH months AS {{monthly_values}},
changes AS (
    SELECT now.entity_id, now.series_id, now.month, now.value - earlier.value AS change
    FROM months AS now
    JOIN months AS earlier
      ON earlier.entity_id = now.entity_id AND earlier.series_id = now.series_id
     AND earlier.month + INTERVAL 1 MONTH = now.month
), moves AS (
    SELECT entity_id, lag_months, (month + to_months(lag_months))::DATE AS month, change AS move
    FROM (SELECT *, unnest(range(7))::INTEGER AS lag_months FROM changes WHERE series_id = 'FEDFUNDS')
)
SELECT entity_id, series_id, lag_months, count(*) AS pair_count,
       if(least(stddev(change), stddev(move)) >= 1e-9, corr(change, move), NULL) AS correlation
FROM changes JOIN moves USING (entity_id, month)
WHERE series_id IN ('DGS10', 'MORTGAGE30US', 'MMNRNJ')
GROUP BY entity_id, series_id, lag_months
HAVING count(*) >= 24
