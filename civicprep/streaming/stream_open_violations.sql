SELECT
    @label(merged.borough) AS borough,
    @severity(current_status) AS severity,
    count(*) AS open_violations,
    count(*) FILTER (@flag_code(rent_impairing) = 1) AS rent_impairing
FROM @merge_violation_updates AS merged
WHERE @flag_code(violation_status) = 1
GROUP BY 1, 2
