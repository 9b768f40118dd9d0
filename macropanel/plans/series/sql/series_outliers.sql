WITH centred AS (
    SELECT *, list_sort(list(value) OVER around) AS near, count(*) OVER around AS n
    FROM {{daily_points}}
    WINDOW around AS (PARTITION BY entity_id, series_id ORDER BY date
                      ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
), medians AS (
    SELECT *, (near[(n + 1) // 2] + near[n // 2 + 1]) / 2 AS local_median FROM centred
), deviations AS (
    SELECT *, list_sort([abs(other - local_median) FOR other IN near]) AS apart FROM medians
)
SELECT entity_id, series_id, date, value, local_median,
       (apart[(n + 1) // 2] + apart[n // 2 + 1]) / 2 AS local_mad
FROM deviations
WHERE local_mad > 0 AND abs(value - local_median) > 5 * 1.4826::DOUBLE * local_mad
