SELECT
    CAST(changed_at AS DATE) AS change_date,
    @label(once.borough) AS borough,
    count(*) AS updates,
    count(*) FILTER (@flag_code(violation_status) = 0) AS closed_updates,
    count(*) FILTER (withdrawn) AS withdrawals,
    count(*) FILTER (@to_place(latitude, longitude) IS NULL) AS unlocated,
    count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS late_updates
FROM (SELECT DISTINCT * FROM violation_updates) AS once
GROUP BY 1, 2
