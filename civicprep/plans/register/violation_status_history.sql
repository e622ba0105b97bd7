WITH openings AS (
    SELECT
        violation_id, changed_at, update_id, withdrawn,
        @label(current_status) AS status,
        @severity(current_status) AS severity
    FROM @each_version
    QUALIFY (status, withdrawn) IS DISTINCT FROM lag((status, withdrawn))
        OVER (PARTITION BY violation_id ORDER BY changed_at NULLS FIRST, update_id)
)
SELECT
    violation_id,
    CAST(row_number() OVER in_order AS INTEGER) AS period_number,
    status,
    severity,
    withdrawn,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY violation_id ORDER BY changed_at NULLS FIRST, update_id)
