WITH
    marked AS (
        SELECT *, count(*) OVER (
            PARTITION BY cell ORDER BY occur_date RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) = 0 AS starts_run
        FROM (SELECT *, @cell_of(place, 256) AS cell FROM @each_victim)
        WHERE place IS NOT NULL AND occur_date IS NOT NULL
    ),
    chained AS (
        SELECT *, max(occur_date) FILTER (starts_run) OVER (PARTITION BY cell ORDER BY occur_date) AS first_date
        FROM marked
    )
SELECT
    cell.cell_row,
    cell.cell_col,
    first_date,
    max(occur_date) AS last_date,
    count(DISTINCT incident_key) AS incidents,
    count(*) AS victims,
    count(*) FILTER (murder_code = 1) AS deaths
FROM chained
GROUP BY cell, first_date
HAVING incidents >= 2
