SELECT * FROM observation_updates
QUALIFY row_number() OVER (PARTITION BY entity_id, series_id, date
                           ORDER BY published_at DESC, update_id DESC) = 1
