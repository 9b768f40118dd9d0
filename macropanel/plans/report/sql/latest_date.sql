SELECT entity_id, max(date) AS latest_date FROM {{load_query}} GROUP BY entity_id
