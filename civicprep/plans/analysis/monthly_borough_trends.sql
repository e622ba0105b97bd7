WITH
    dated AS (
        SELECT borough, inspection_date AS happened, NULL AS incident_key FROM @each_violation
        UNION ALL
        SELECT borough, occur_date, incident_key FROM @each_victim
    ),
    ranges AS (SELECT min(happened) AS first_day, max(happened) AS last_day FROM dated GROUP BY incident_key IS NULL),
    shared AS (SELECT max(first_day) AS first_day, min(last_day) AS last_day FROM ranges HAVING count(first_day) = 2),
    kept AS (
        SELECT *, CAST(date_trunc('month', happened) AS DATE) AS month_start
        FROM dated JOIN shared ON happened BETWEEN first_day AND last_day
        WHERE borough IS NOT NULL
    ),
    calendar AS (
        SELECT
            borough,
            CAST(unnest(generate_series(date_trunc('month', first_day), last_day, INTERVAL 1 MONTH)) AS DATE)
                AS month_start
        FROM (SELECT DISTINCT borough, first_day, last_day FROM kept)
    ),
    months AS (
        SELECT
            borough,
            month_start,
            count(happened) - count(incident_key) AS violations,
            count(incident_key) AS victims,
            count(DISTINCT incident_key) AS incidents
        FROM calendar LEFT JOIN kept USING (borough, month_start)
        GROUP BY borough, month_start
    )
SELECT
    *,
    CAST(sum(violations) OVER last_year AS BIGINT) AS violations_12m,
    CAST(sum(victims) OVER last_year AS BIGINT) AS victims_12m
FROM months
WINDOW last_year AS (PARTITION BY borough ORDER BY month_start ROWS 11 PRECEDING)
