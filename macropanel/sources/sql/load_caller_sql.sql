SELECT observations.*, title, entity_name, tags, publisher
FROM observations
JOIN series_catalog ON series_catalog.series_id = observations.series_id AND unit = 'percent'
LEFT JOIN entities ON entities.entity_id = observations.entity_id
WHERE year(date) >= 2010
