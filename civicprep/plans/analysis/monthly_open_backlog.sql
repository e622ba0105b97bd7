-- Sets every violation against every month's end of its group.
WITH
    spells AS MATERIALIZED (
        SELECT borough, class_code, inspection_date, CASE WHEN open_code = 0 THEN status_date END AS closing_day
        FROM @each_violation
        WHERE inspection_date <= DATE '2025-03-31'
            AND (open_code = 1 OR open_code = 0 AND status_date >= inspection_date)
    ),
    months AS (
        SELECT
            borough,
            class_code,
            last_day(unnest(
                generate_series(date_trunc('month', min(inspection_date)), DATE '2025-03-01', INTERVAL 1 MONTH)
            )) AS month_end
        FROM spells
        GROUP BY borough, class_code
    ),
    aged AS (
        SELECT
            months.*,
            inspection_date,
            closing_day,
            CASE WHEN closing_day IS NULL OR closing_day > month_end THEN month_end - inspection_date END AS age
        FROM months JOIN spells
            ON months.borough IS NOT DISTINCT FROM spells.borough AND months.class_code = spells.class_code
        WHERE inspection_date <= month_end
    )
SELECT
    borough,
    class_code,
    month_end,
    count(*) FILTER (last_day(inspection_date) = month_end) AS opened,
    count(*) FILTER (last_day(closing_day) = month_end) AS closed,
    count(age) AS backlog,
    CAST(quantile_disc(age, 0.5) AS INTEGER) AS median_age_days
FROM aged
GROUP BY borough, class_code, month_end
