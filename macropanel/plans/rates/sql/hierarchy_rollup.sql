WITH RECURSIVE members AS (
    SELECT entity_id AS head, entity_id AS member, weight, 0 AS links FROM entities
    UNION ALL
    SELECT head, entity_id, entities.weight, links + 1
    FROM members JOIN entities ON parent_id = member AND entity_id <> head
)
SELECT head AS entity_id, count(*) AS member_count, max(links) AS levels_below,
       count(real_rate_10y) AS rated_count,
       sum(weight * real_rate_10y) / sum(weight) FILTER (real_rate_10y IS NOT NULL) AS group_real_rate
FROM members LEFT JOIN {{latest_metrics}} AS latest ON latest.entity_id = if(weight > 0, member, NULL)
GROUP BY head
