SELECT date,
       CASE grouping(zone_name, kind) WHEN 0 THEN 'zone_kind' WHEN 1 THEN 'zone' ELSE 'all' END
           AS group_level,
       zone_name, kind, count(*) AS entity_count,
       count(*) FILTER (real_rate_10y < 0) AS negative_count,
       sum(weight * inflation_yoy) / sum(weight) AS inflation_yoy,
       sum(weight * real_rate_10y) / sum(weight) AS real_rate_10y
FROM {{real_rate_metrics}} JOIN entities USING (entity_id)
WHERE weight > 0
GROUP BY date, ROLLUP (zone_name, kind)
