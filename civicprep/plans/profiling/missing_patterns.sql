WITH
    numbered AS (
        SELECT row_number() OVER () AS nth, * EXCLUDE (violation_id, building_id, registration_id) FROM violations
    ),
    ordered AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE violations)),
    gaps AS (
        SELECT
            coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (@is_missing(value)), '') AS missing_columns,
            CAST(count(*) FILTER (@is_missing(value)) AS INTEGER) AS column_count
        FROM (FROM numbered UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (nth)))))
        JOIN ordered USING (column_name)
        GROUP BY nth
    )
SELECT *, count(*) AS row_count, count(*) / (SELECT count(*) FROM violations) AS share
FROM gaps
GROUP BY missing_columns, column_count
