SELECT DISTINCT ON (entity_id, series_id, last_day(date)) *
FROM {{load_query}}
ORDER BY date DESC, value DESC NULLS LAST
