WITH durations AS (
    SELECT borough, class_code, list_sort(list(CAST(status_date - inspection_date AS INTEGER))) AS days
    FROM @each_violation
    WHERE open_code = 0 AND status_date >= inspection_date
    GROUP BY borough, class_code
)
SELECT
    borough,
    class_code,
    len(days) AS violations,
    days[(50 * len(days) + 99) // 100] AS p50_days,
    days[(90 * len(days) + 99) // 100] AS p90_days,
    days[(99 * len(days) + 99) // 100] AS p99_days
FROM durations
