WITH recent AS (SELECT * FROM observations WHERE year(date) >= 2015)
SELECT DATE '2010-01-01' AS start_date, * FROM {{publish_report}}
UNION ALL (
    WITH observations AS (SELECT * FROM recent)
    SELECT DATE '2015-01-01', * FROM {{publish_report}}
)
