-- The rows that get a predicted class.
SELECT DISTINCT
    violation_id,
    CASE WHEN @label(violation_class) IN ('a', 'b', 'c', 'i') THEN @label(violation_class) END AS known_class,
    violation_id % 5 = 0 AS held_out
FROM violations
