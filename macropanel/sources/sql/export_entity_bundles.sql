WITH reported AS (
    SELECT entity_id,
           list_sort(list(DISTINCT series_id) FILTER (series_id IS NOT NULL)) AS series_ids,
           count(*) AS observation_count, max(date) AS latest_date
    FROM observations
    GROUP BY entity_id
)
SELECT entity_id, entity_name, tags, publisher, coalesce(series_ids, []) AS series_ids,
       coalesce(observation_count, 0) AS observation_count, latest_date
FROM entities LEFT JOIN reported USING (entity_id)
