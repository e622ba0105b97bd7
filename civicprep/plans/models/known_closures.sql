-- The rows that get a probability of slow closure.
SELECT
    violation_id,
    CASE
        WHEN year(inspection_date) >= 2025 THEN NULL
        WHEN open_code = 1 OR (open_code = 0 AND status_date - inspection_date > 90) THEN true
        WHEN open_code = 0 AND status_date - inspection_date BETWEEN 0 AND 90 THEN false
    END AS slow,
    year(inspection_date) >= 2023 AS held_out
FROM @each_violation
WHERE inspection_date IS NOT NULL
