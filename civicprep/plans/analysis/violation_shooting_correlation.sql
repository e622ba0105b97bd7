-- Lists every cell for every year, empty or not.
WITH
    dated AS (
        SELECT CAST(year(happened) AS INTEGER) AS event_year, @cell_of(place, 256) AS cell, is_victim
        FROM (
            SELECT inspection_date AS happened, place, false AS is_victim FROM @each_violation
            UNION ALL
            SELECT occur_date, place, true FROM @each_victim
        )
        WHERE happened IS NOT NULL AND place IS NOT NULL
    ),
    grid AS (SELECT event_year, unnest((SELECT list(DISTINCT cell) FROM dated)) AS cell FROM dated GROUP BY event_year),
    counts AS (
        SELECT event_year, count(*) FILTER (NOT is_victim) AS x, count(*) FILTER (is_victim) AS y
        FROM grid LEFT JOIN dated USING (event_year, cell)
        GROUP BY event_year, cell
    )
SELECT
    event_year,
    count(*) AS cells,
    CAST(sum(x) AS BIGINT) AS violations,
    CAST(sum(y) AS BIGINT) AS victims,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM counts
GROUP BY event_year
HAVING sum(x) > 0 AND sum(y) > 0
