SELECT entity_id, series_id, min(month) AS first_month, max(month) AS last_month,
       count(*)::INTEGER AS month_count, value_before, value_after
FROM {{bracketed_months}} JOIN series_catalog USING (series_id)
WHERE month <> month_before
GROUP BY entity_id, series_id, cadence, month_before, value_before, value_after
HAVING cadence <> 'quarterly' OR count(*) >= 3
