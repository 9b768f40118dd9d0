-- The recursion, one point of every series at a time.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY entity_id, series_id ORDER BY date) AS position
    FROM {{daily_points}}
), walk AS (
    SELECT *, value AS smoothed, NULL::DOUBLE AS surprise FROM points WHERE position = 1
    UNION ALL
    SELECT p.*, p.value + pow(0.5, (p.date - w.date) / 30) * (w.smoothed - p.value), p.value - w.smoothed
    FROM walk AS w
    JOIN points AS p
      ON p.entity_id = w.entity_id AND p.series_id = w.series_id AND p.position = w.position + 1
)
SELECT * EXCLUDE (position) FROM walk
