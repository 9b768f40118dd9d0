WITH RECURSIVE line AS (
    SELECT 'MMNRNJ' AS series_id
    UNION
    SELECT successor_id FROM series_catalog JOIN line USING (series_id)
), spliced AS (
    SELECT entity_id, month AS date, 'MMNRNJ' AS series_id, value
    FROM {{splice_successor_series}}
    WHERE family_id IN (SELECT series_id FROM line)
), continued AS (
    SELECT * FROM spliced
    UNION ALL
    SELECT * FROM observations WHERE series_id <> 'MMNRNJ' OR NOT EXISTS (SELECT * FROM spliced)
), products AS (
    WITH observations AS (SELECT * FROM continued)
    SELECT * FROM {{deposit_vs_loan}}
)
SELECT * FROM products
