SELECT DISTINCT * FROM observation_updates
