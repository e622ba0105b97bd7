SELECT update_id, violation_id, building_id, lag(changed_at) OVER in_order AS closed_at, changed_at AS reopened_at
FROM (SELECT *, @flag_code(violation_status) AS open_code FROM @each_version)
WHERE NOT withdrawn AND open_code <> -1
WINDOW in_order AS (PARTITION BY violation_id ORDER BY changed_at NULLS FIRST, update_id)
QUALIFY open_code = 1 AND lag(open_code) OVER in_order = 0
