WITH steps AS (
    SELECT update_id, column_name, violation_id, lag(new_value) OVER in_order AS old_value, new_value
    FROM (
        SELECT * EXCLUDE (building_id, registration_id, withdrawn, received_at) FROM @each_version WHERE NOT withdrawn
    )
    UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (violation_id, update_id, changed_at))))
    WINDOW in_order AS (PARTITION BY violation_id, column_name ORDER BY changed_at NULLS FIRST, update_id)
    QUALIFY row_number() OVER in_order > 1
)
SELECT * FROM steps WHERE @label(old_value) IS DISTINCT FROM @label(new_value)
