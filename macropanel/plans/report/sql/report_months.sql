-- The last observation of each month, for the series and dates that the report reads.
SELECT entity_id, series_id, make_date(year(date), month(date), 1) AS month,
       date AS last_date, value AS month_value
FROM {{keep_latest_in_period}}
