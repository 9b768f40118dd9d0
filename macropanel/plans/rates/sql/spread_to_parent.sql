WITH yields AS (
    SELECT entity_id, date, value AS dgs10 FROM {{daily_points}} WHERE series_id = 'DGS10'
), children AS (
    SELECT entity_id, date, parent_id, dgs10
    FROM yields JOIN entities USING (entity_id)
    WHERE parent_id IS NOT NULL
)
SELECT children.*,
       if(children.date - parent.date <= 31, parent.date, NULL) AS parent_date,
       if(parent_date IS NULL, NULL, parent.dgs10) AS parent_dgs10,
       children.dgs10 - parent_dgs10 AS spread
FROM children
ASOF LEFT JOIN yields AS parent ON parent.entity_id = parent_id AND children.date >= parent.date
