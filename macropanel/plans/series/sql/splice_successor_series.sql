WITH RECURSIVE members AS (
    SELECT series_id, series_id AS family_id, 0 AS links
    FROM series_catalog
    WHERE successor_id IS NULL OR successor_id NOT IN (SELECT series_id FROM series_catalog)
    UNION ALL
    SELECT series_catalog.series_id, family_id, links + 1
    FROM series_catalog JOIN members ON successor_id = members.series_id
)
SELECT entity_id, family_id, month, value, series_id AS source_series_id
FROM {{monthly_values}} JOIN members USING (series_id)
WHERE family_id IN (SELECT family_id FROM members GROUP BY family_id HAVING count(*) > 1)
QUALIFY row_number() OVER (PARTITION BY entity_id, family_id, month ORDER BY links, series_id) = 1
