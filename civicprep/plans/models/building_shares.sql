-- The rows that get a cluster.
SELECT
    building_id,
    count(*) FILTER (class_code = 1) / count(*) AS share_a,
    count(*) FILTER (class_code = 2) / count(*) AS share_b,
    count(*) FILTER (class_code = 3) / count(*) AS share_c,
    count(*) FILTER (open_code = 1) / count(*) AS share_open
FROM @each_violation
WHERE building_id IS NOT NULL
GROUP BY building_id
HAVING count(*) >= 5
