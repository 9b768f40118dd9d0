WITH states AS (
    SELECT entity_id, series_id, date, NULL::TIMESTAMP AS valid_from, [value] AS state
    FROM {{daily_values}} SEMI JOIN observation_updates USING (entity_id, series_id, date)
    UNION ALL
    SELECT entity_id, series_id, date, published_at, arg_max(if(withdrawn, [], [value]), update_id)
    FROM observation_updates
    GROUP BY ALL
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY entity_id, series_id, date ORDER BY valid_from NULLS FIRST)
)
SELECT entity_id, series_id, date, (sum(len(state)) OVER history)::INTEGER AS version_no,
       state[1] AS value, valid_from, lead(valid_from) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY entity_id, series_id, date ORDER BY valid_from NULLS FIRST)
QUALIFY len(state) = 1
