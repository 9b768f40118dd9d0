SELECT entity_id, points.date,
       row_number() OVER (PARTITION BY entity_id ORDER BY points.date) AS point_no,
       points.dgs10, points.inflation_yoy, points.real_rate_10y,
       latest.real_rate_10y AS current_real_rate_10y,
       latest.real_mortgage_30y AS mortgage_real_yield,
       latest.real_deposit_yield AS deposit_real_yield,
       trend_delta
FROM {{fisher_gap}} AS points
JOIN {{latest_metrics}} AS latest USING (entity_id)
JOIN {{rate_trend}} USING (entity_id)
