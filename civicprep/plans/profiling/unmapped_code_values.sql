WITH
    once AS (SELECT DISTINCT * FROM violations),
    unmapped(column_name, text, default_code) AS (
        SELECT 'violation_class', violation_class, 0 FROM once WHERE @class_code(violation_class) = 0
        UNION ALL
        SELECT 'current_status', current_status, -1 FROM once ANTI JOIN status_codes ON status = @label(current_status)
        UNION ALL
        SELECT 'violation_status', violation_status, -1 FROM once WHERE @flag_code(violation_status) = -1
        UNION ALL
        SELECT 'rent_impairing', rent_impairing, -1 FROM once WHERE @flag_code(rent_impairing) = -1
        UNION ALL
        SELECT 'statistical_murder_flag', statistical_murder_flag, 2 FROM shootings
        WHERE @murder_code(statistical_murder_flag) = 2
    )
SELECT column_name, if(@is_missing(text), NULL, lower(text)) AS value, count(*) AS value_count, default_code
FROM unmapped
GROUP BY ALL
