SELECT date, series_id, value FROM observations
