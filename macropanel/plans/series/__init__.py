"""General time series analyses: calendar alignment, growth, smoothing, data quality and coverage."""
