WITH
    cells AS (
        SELECT violation_id, column_name, @label(value) AS text
        FROM (SELECT DISTINCT * FROM violations)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (
            boro_id, borough, street_name, street_code, postcode, neighborhood, order_number, violation_class,
            current_status_id, current_status, violation_status
        ))
    ),
    joint AS (
        SELECT a.column_name AS determinant, b.column_name AS dependent, a.text, count(a.text || b.text) AS n
        FROM cells AS a JOIN cells AS b ON a.violation_id = b.violation_id AND a.column_name <> b.column_name
        GROUP BY a.column_name, b.column_name, a.text, b.text
    )
SELECT
    determinant,
    dependent,
    CAST(sum(total) AS BIGINT) AS row_count,
    CAST(sum(best) AS BIGINT) AS agreeing_count,
    agreeing_count / nullif(row_count, 0) AS strength
FROM (SELECT determinant, dependent, sum(n) AS total, max(n) AS best FROM joint GROUP BY determinant, dependent, text)
GROUP BY determinant, dependent
