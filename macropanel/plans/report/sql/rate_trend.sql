SELECT entity_id, recent_avg AS recent_6m_avg, prior_avg AS prior_6m_avg,
       recent_avg - prior_avg AS trend_delta, if(trend_delta > 0, 'up', 'down') AS trend_direction
FROM {{band_averages}}
